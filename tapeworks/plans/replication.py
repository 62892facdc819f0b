"""Replication of warehouse tables to a second warehouse, per a replication spec.

Each spec entry names a table's key, the column its date range applies to, the
columns to drop and to rename. Bar tables replicate raw rows one per key; report
tables replicate their keyed loads. Duplicate keys are skipped (the target row wins,
then the first delivery) or replaced (the new row overwrites); no other action
exists.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.columns import first_per_key
from tapeworks.operators import eod
from tapeworks.operators.archive import first_delivery
from tapeworks.sinks.keyed import FILE_ROWS, insert_ignore_table, upsert_table
from tapeworks.sources.tables import read_table

ACTIONS = ("skip", "replace")


@dataclass(frozen=True)
class TableSpec:
    keys: list[str]
    date_col: str
    drop: list[str] = field(default_factory=list)
    rename: dict[str, str] = field(default_factory=dict)
    symbol_col: str = "symbol"


SPEC = {
    "cash_bars": TableSpec(["symbol", "ts"], "ts", ["received_at"], {"symbol": "nse_symbol", "ts": "timestamp"}),
    "futures_bars": TableSpec(["symbol", "ts", "fut_series"], "ts", ["received_at"],
                              {"symbol": "nse_symbol", "ts": "timestamp"}),
    "cash_eod": TableSpec(["symbol", "trade_date"], "trade_date"),
    "futures_eod": TableSpec(["symbol", "expiry_dt", "trade_date"], "trade_date"),
    "delivery_report": TableSpec(["symbol", "trade_date"], "trade_date"),
}


def source_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The stored form of a table: raw bar rows, or the keyed report loads."""
    if table == "cash_eod":
        return eod.load_cash_eod(read_table(spark, root, table))
    if table == "futures_eod":
        return eod.load_futures_eod(read_table(spark, root, table))
    if table == "delivery_report":
        return eod.load_delivery(read_table(spark, root, table))
    return read_table(spark, root, table)


def replica(rows: DataFrame, spec: TableSpec, start: dt.date | str | None = None,
            end: dt.date | str | None = None, symbols: list[str] | None = None,
            action: str = "skip") -> DataFrame:
    """Rows of a table to replicate, one per key, in the target's column names.

    The date range is inclusive on both ends; ``symbols`` match exactly. ``skip``
    keeps each key's first delivery, ``replace`` its latest.
    """
    if action not in ACTIONS:
        raise ValueError(f"unknown replication action {action!r}; use one of {ACTIONS}")
    day = F.to_date(spec.date_col)
    kind = rows.schema[spec.date_col].dataType  # bounds on the stored column reach the scan
    if start is not None:
        rows = rows.where(F.col(spec.date_col) >= F.lit(start).cast("date").cast(kind))
    if end is not None:
        rows = rows.where(F.col(spec.date_col) < F.date_add(F.lit(end).cast("date"), 1).cast(kind))
    if symbols is not None:
        rows = rows.where(F.col(spec.symbol_col).isin(list(symbols)))
    if "received_at" in rows.columns:
        rows = first_delivery(rows, spec.keys) if action == "skip" else _latest(rows, spec.keys)
    rows = rows.withColumn("trade_day", day).drop(*spec.drop)
    for old, new in spec.rename.items():
        rows = rows.withColumnRenamed(old, new)
    return rows


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_key(rows, keys, [F.col("received_at").desc_nulls_last(), F.col("volume").desc_nulls_last(),
                                      F.col("close").desc_nulls_last()])


def target_keys(spec: TableSpec) -> list[str]:
    return [spec.rename.get(k, k) for k in spec.keys]


def replicate_tables(spark: SparkSession, root: str, tables: list[str] | None = None,
                     start: dt.date | str | None = None, end: dt.date | str | None = None,
                     symbols: list[str] | None = None, action: str = "skip") -> DataFrame:
    """The rows that a replication run copies, under ``table`` and in the target's column names.

    Columns that a table lacks are NULL; :func:`write_replication` writes each to its own table.
    """
    parts = [replica(source_rows(spark, root, name), SPEC[name], start, end, symbols, action).select(F.lit(name).alias("table"), "*")
             for name in tables or SPEC]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_replication(spark: SparkSession, root: str, target: str, tables: list[str] | None = None,
                      start: dt.date | str | None = None, end: dt.date | str | None = None,
                      symbols: list[str] | None = None, action: str = "skip",
                      max_rows_per_file: int = FILE_ROWS) -> dict:
    """Copy the chosen tables into ``target/<table>``, partitioned by day.

    ``skip`` inserts only keys the target lacks (a rerun adds nothing); ``replace``
    upserts, so the new rows overwrite the target's. Files hold at most
    ``max_rows_per_file`` rows.
    """
    out = {}
    for name in tables or list(SPEC):
        spec = SPEC[name]
        rows = replica(source_rows(spark, root, name), spec, start, end, symbols, action)
        path = f"{target}/{name}"
        if action == "skip":
            out[name] = insert_ignore_table(spark, path, rows, target_keys(spec), "trade_day",
                         max_rows_per_file=max_rows_per_file)
        else:
            upsert_table(spark, path, rows, target_keys(spec), "trade_day",
                         max_rows_per_file=max_rows_per_file)
            out[name] = None
    return out
