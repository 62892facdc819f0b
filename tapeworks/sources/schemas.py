"""The warehouse tables as declared: columns, key, partition column and value checks.

Nothing on storage enforces them. :func:`create_tables` makes each missing table, and
:func:`audit` tells before a load how many rows would break a constraint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PRICES = "open double, high double, low double, close double"
_BAR = f"{_PRICES}, vwap double, volume bigint, cum_vol bigint"
_PARTICIPANTS = ("client_type string, " + ", ".join(f"{c} bigint" for c in (
    "future_index_long", "future_index_short", "future_stock_long", "future_stock_short", "option_index_call_long",
    "option_index_put_long", "option_index_call_short", "option_index_put_short", "option_stock_call_long",
    "option_stock_put_long", "option_stock_call_short", "option_stock_put_short", "total_long_contracts",
    "total_short_contracts")) + ", trade_date date, month string")


@dataclass(frozen=True)
class Declared:
    """A table's columns as DDL, its key, and a condition that holds for rows that break a check."""

    columns: str
    keys: tuple[str, ...]
    partition: str
    broken: str = "false"


TABLES = {
    "cash_bars": Declared(f"symbol string, ts timestamp_ntz, {_BAR}, received_at timestamp_ntz, trade_date date", ("symbol", "ts"), "trade_date",
                          "open <= 0 or high <= 0 or low <= 0 or close <= 0 or vwap < 0 or volume < 0 or cum_vol < 0"),
    "futures_bars": Declared(f"symbol string, ts timestamp_ntz, fut_series string, {_BAR}, coi bigint, oi bigint, received_at timestamp_ntz, trade_date date",
                             ("symbol", "ts", "fut_series"), "trade_date", "oi < 0 or volume < 0 or cum_vol < 0 or fut_series not in ('F1', 'F2', 'F3')"),
    # futures that wait for their day's cash or nearest-series records, and what has landed of these
    "held_futures": Declared(f"symbol string, ts timestamp_ntz, fut_series string, {_BAR}, coi bigint, oi bigint, received_at timestamp_ntz, trade_date date",
                             ("symbol", "ts", "fut_series"), "trade_date"),
    "landed_series": Declared("symbol string, series string, trade_date date", ("symbol", "series", "trade_date"), "trade_date"),
    "cash_eod": Declared(f"symbol string, series string, {_PRICES}, last double, prevclose double, tottrdqty bigint, tottrdval double, trade_date date, "
                         "totaltrades bigint, isin string, avg_price double, deliv_qty bigint, deliv_per double, month string", ("symbol", "trade_date"), "month"),
    "futures_eod": Declared(f"instrument string, symbol string, expiry_dt date, {_PRICES}, settle_pr double, contracts bigint, val_inlakh double, "
                            "open_int bigint, chg_in_oi bigint, trade_date date, underlying_pr double, month string", ("symbol", "expiry_dt", "trade_date"), "month"),
    "delivery_report": Declared("record_type string, sr_no bigint, symbol string, series string, quantity_traded bigint, deliverable_quantity bigint, "
                                "del_percent double, trade_date date, month string", ("symbol", "trade_date"), "month"),
    "participant_oi": Declared(_PARTICIPANTS, ("client_type", "trade_date"), "month"),
    "participant_volume": Declared(_PARTICIPANTS, ("client_type", "trade_date"), "month"),
    # feature families add their columns when they are first written
    "daily_features": Declared("symbol string, trade_date date", ("symbol", "trade_date"), "trade_date"),
}


def schema_of(name: str) -> T.StructType:
    """A table's declared columns."""
    return T.StructType.fromDDL(TABLES[name].columns)


def create_tables(spark: SparkSession, warehouse: str, names: list[str] | None = None) -> list[str]:
    """Create each declared table that ``warehouse`` lacks, empty; returns their names."""
    from tapeworks.sinks.keyed import EMPTY_PARTITION, table_exists

    made = [n for n in names or TABLES if not table_exists(spark, f"{warehouse}/{n}")]
    for name in made:
        column = TABLES[name].partition
        rows = spark.createDataFrame([], schema_of(name)).drop(column)
        rows.write.parquet(f"{warehouse}/{name}/{column}={EMPTY_PARTITION}")
    return made


def audit(rows: DataFrame, name: str) -> DataFrame:
    """``key`` and ``check``: rows read, and those that would break the declared constraint.

    A key is broken by rows with a NULL in it and by all rows but one of each complete key.
    NULL and NaN break no check. Rows are counted by key before anything is shuffled.
    """
    table = TABLES[name]
    keyed = rows.groupBy(*table.keys).agg(F.count("*").alias("n"), F.count_if(F.expr(table.broken)).alias("broken"))
    missing = F.expr(" or ".join(f"{k} is null" for k in table.keys))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    sums = keyed.agg(total("n").alias("n"), total(F.when(missing, F.col("n")).otherwise(F.col("n") - 1)).alias("key"), total("broken").alias("check"))
    return sums.select(F.lit(name).alias("table_name"), F.inline(F.array(
        *[F.struct(F.lit(c).alias("constraint"), F.col("n").alias("rows_read"), F.col(c).alias("rows_broken")) for c in ("key", "check")])))
