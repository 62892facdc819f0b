"""Reading per-symbol bar archives back into bar rows.

An archive folder, as :func:`tapeworks.plans.bars.write_archive` writes it, holds one
CSV folder per symbol (``symbol=<name>``), with a header and one row per cash minute:
the cash values, then each futures series' values under ``F1_``, ``F2_`` and ``F3_``
prefixes. The whole folder is read in one CSV scan, every value as text, then cast
with ``try_cast`` so a malformed value becomes NULL and fails bar validation later
instead of failing the read. Futures rows are recovered by unpivoting the three series
in the same pass (no shuffle).

Archives carry no arrival time; a row's ``received_at`` is its file's modification
time, so among repeated keys the row from the older file wins.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeworks import params
from tapeworks.functions.times import read_time

# Bar values of the archive layout and their types in the bar tables.
CASH_VALUE_TYPES = {
    "open": "double", "high": "double", "low": "double", "close": "double", "vwap": "double",
    "volume": "bigint", "cum_vol": "bigint",
}
FUTURES_VALUE_TYPES = {**CASH_VALUE_TYPES, "coi": "bigint", "oi": "bigint"}


def archive_columns() -> list[str]:
    """Columns of an archive file, in file order (the symbol names the folder)."""
    cols = ["dt", "date", "time", *CASH_VALUE_TYPES]
    for s in params.FUTURES_SERIES:
        cols += [f"{s}_{c}" for c in FUTURES_VALUE_TYPES]
    return cols


def _text_schema() -> T.StructType:
    # The symbol is read as text too: a folder named like a number must stay a string.
    fields = [T.StructField(c, T.StringType()) for c in archive_columns()]
    return T.StructType(fields + [T.StructField("symbol", T.StringType())])


def archived_time(column: str = "dt") -> Column:
    """An archive line's time, in whatever form that year's archives have it; NULL if unreadable."""
    return F.coalesce(F.col(column).try_cast("timestamp_ntz"), read_time(F.col(column)))


def read_lines(spark: SparkSession, path: str, column: str = "dt") -> DataFrame:
    """Every line of the CSV archives below ``path``: ``file_name``, ``symbol``, the time as text and as read.

    The symbol names the folder, as :func:`tapeworks.plans.bars.write_archive` has it. Lines
    whose time can't be read stay, with ``ts`` NULL.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in spark.read.option("header", True).csv(path).columns])
    lines = spark.read.option("header", True).schema(text).csv(path)  # a folder named like a number stays a string
    return lines.select(F.col("_metadata.file_path").alias("file_name"), "symbol",
                        F.col(column).alias("text"), archived_time(column).alias("ts"))


def archive_dates(lines: DataFrame) -> DataFrame:
    """Each archive's lines, those without a readable time, and its first and latest date."""
    day = F.to_date("ts")
    return lines.groupBy("symbol").agg(F.count("*").alias("lines"), F.count_if(F.col("ts").isNull()).alias("unread"),
                                       F.min(day).alias("first_date"), F.max(day).alias("latest_date"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The typed wide archive: ``symbol``, ``dt``, ``date``, ``time``, cash values and
    the three series' values, plus ``received_at`` from the file's modification time."""
    raw = spark.read.option("header", True).schema(_text_schema()).csv(path)
    typed: dict[str, Column] = {
        "dt": archived_time(),
        "date": F.col("date").try_cast("date"),
        **{c: F.col(c).try_cast(t) for c, t in CASH_VALUE_TYPES.items()},
    }
    for s in params.FUTURES_SERIES:
        typed.update({f"{s}_{c}": F.col(f"{s}_{c}").try_cast(t) for c, t in FUTURES_VALUE_TYPES.items()})
    return raw.select(
        F.col("symbol"), *[typed.get(c, F.col(c)).alias(c) for c in archive_columns()],
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
    )


def read_series_archive(spark: SparkSession, path: str) -> DataFrame:
    """Futures bar rows of the per-series archives at ``path``, one folder per symbol and series.

    ``received_at`` is the file's modification time, as in :func:`read_archive`.
    """
    columns = ["symbol", "fut_series", "dt", "date", "time", *FUTURES_VALUE_TYPES]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "file_name"]])
    raw = spark.read.option("header", True).schema(schema).csv(path)
    return raw.select(
        "symbol", archived_time().alias("ts"), "fut_series",
        *[F.col(c).try_cast(t).alias(c) for c, t in FUTURES_VALUE_TYPES.items()],
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"))


def _since(df: DataFrame, start_date) -> DataFrame:
    if start_date is None:
        return df
    return df.where(F.col("ts") >= F.lit(start_date).cast("date").cast("timestamp_ntz"))


def archive_cash_bars(archive: DataFrame, start_date=None) -> DataFrame:
    """Cash bar rows of a typed archive, from ``start_date`` (inclusive) if given.

    Rows are returned as archived; session and validity rules are applied where the
    rows are loaded (see :func:`tapeworks.operators.bars.clean_bars`)."""
    rows = archive.select("symbol", F.col("dt").alias("ts"), *CASH_VALUE_TYPES, "received_at")
    return _since(rows, start_date)


def archive_futures_bars(archive: DataFrame, start_date=None) -> DataFrame:
    """Futures bar rows of a typed archive: one row per minute and series present.

    A series is present in a row when any of its values is. A series the archive
    filled from a nearer one (a symbol without F2 or F3 rows) reads back as that
    series' copy, as the archive holds it.
    """
    series = [
        F.struct(F.lit(s).alias("fut_series"),
                 *[F.col(f"{s}_{c}").alias(c) for c in FUTURES_VALUE_TYPES])
        for s in params.FUTURES_SERIES
    ]
    present = reduce(operator.or_, [F.col(c).isNotNull() for c in FUTURES_VALUE_TYPES])
    rows = (
        archive.select("symbol", F.col("dt").alias("ts"), "received_at", F.inline(F.array(*series)))
        .where(present)
        .select("symbol", "ts", "fut_series", *FUTURES_VALUE_TYPES, "received_at")
    )
    return _since(rows, start_date)
