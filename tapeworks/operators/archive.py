"""Per-symbol bar archives: the wide cash-plus-futures layout and day-wise appends.

An archive holds one symbol's minutes in time order. Here it is a DataFrame keyed by
``(symbol, dt)``; writing it partitioned by symbol gives one folder per symbol whose
part files, produced from a range partitioning on ``(symbol, dt)``, follow each other
in time order. A hot symbol is split over several tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.functions.columns import first_per_key
from tapeworks.operators.bars import delivery_order

CASH_ARCHIVE = ["open", "high", "low", "close", "vwap", "volume", "cum_vol"]
FUTURES_ARCHIVE = CASH_ARCHIVE + ["coi", "oi"]


def first_delivery(bars: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, earliest received first, ties to least volume then close."""
    return first_per_key(bars, keys, delivery_order(bars.columns))


def wide_layout(cash: DataFrame, futures: DataFrame) -> DataFrame:
    """One row per cash minute with the three futures series alongside.

    No session or validity filter. Series columns hold that minute's row of the
    series, NULL when absent. A symbol without any F2 rows copies F1 into F2, then
    one without F3 rows copies the (possibly copied) F2 into F3.
    """
    c = first_delivery(cash, ["symbol", "ts"]).select("symbol", "ts", *CASH_ARCHIVE)
    f = first_delivery(futures, ["symbol", "ts", "fut_series"])
    series = params.FUTURES_SERIES
    pivoted = f.groupBy("symbol", "ts").agg(*[
        F.max(F.when(F.col("fut_series") == s, F.struct(*FUTURES_ARCHIVE))).alias(s) for s in series])
    has = futures.groupBy("symbol").agg(*[
        F.max(F.col("fut_series") == s).alias(f"_has_{s}") for s in series[1:]])
    wide = c.join(pivoted, ["symbol", "ts"], "left").join(has, "symbol", "left")
    f1, f2, f3 = (F.col(s) for s in series)
    f2 = F.when(F.coalesce(F.col(f"_has_{series[1]}"), F.lit(False)), f2).otherwise(f1)
    f3 = F.when(F.coalesce(F.col(f"_has_{series[2]}"), F.lit(False)), f3).otherwise(f2)
    cols: list[Column] = [
        F.col("symbol"), F.col("ts").alias("dt"), F.to_date("ts").alias("date"),
        F.date_format("ts", "HH:mm:ss").alias("time"), *[F.col(c) for c in CASH_ARCHIVE]]
    for name, struct in zip(series, (f1, f2, f3)):
        cols += [struct[c].alias(f"{name}_{c}") for c in FUTURES_ARCHIVE]
    return wide.select(*cols)


def series_layout(futures: DataFrame) -> DataFrame:
    """The first delivery of every futures minute, with the name of its series' archive.

    No session or validity filter, and no series is filled from another: minutes without a
    cash bar are kept, so the archives restore all that was delivered.
    """
    name = F.concat("symbol", F.lit("_"), "fut_series", F.lit(".csv"))
    return first_delivery(futures, ["symbol", "ts", "fut_series"]).select(
        name.alias("file_name"), "symbol", "fut_series", F.col("ts").alias("dt"), F.to_date("ts").alias("date"),
        F.date_format("ts", "HH:mm:ss").alias("time"), *FUTURES_ARCHIVE)


def latest_archived_dates(archive: DataFrame, ts: str = "ts") -> DataFrame:
    """Latest archived date per symbol: the point an append resumes from."""
    return archive.groupBy("symbol").agg(F.max(F.to_date(ts)).alias("_latest"))


def append_new_days(archive: DataFrame, pull: DataFrame, ts: str = "ts") -> DataFrame:
    """Rows of a new pull dated strictly after the symbol's latest archived date.

    A symbol with no archive takes all its new rows; a day already partly archived is
    never completed. Rows are copied unchanged, repeats included.
    """
    latest = latest_archived_dates(archive, ts)
    joined = pull.join(latest, "symbol", "left")
    keep = F.col("_latest").isNull() | (F.to_date(ts) > F.col("_latest"))
    return joined.where(keep).select(*pull.columns)


def for_archive_write(archive: DataFrame, ts: str = "dt") -> DataFrame:
    """Range-partitioned by ``(symbol, ts)`` and sorted within partitions, ready for a
    per-symbol ``partitionBy('symbol')`` CSV write in time order."""
    return archive.repartitionByRange("symbol", ts).sortWithinPartitions("symbol", ts)
