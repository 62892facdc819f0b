"""Bar archives written and read back: an exact round trip of the wide layout, and the
bar rows recovered from it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tapeworks.operators import archive as arch
from tapeworks.plans.bars import write_archive
from tapeworks.sources.archives import (
    archive_cash_bars,
    archive_columns,
    archive_futures_bars,
    read_archive,
)

CASH_SCHEMA = ("symbol string, ts timestamp_ntz, open double, high double, low double, close double, "
               "vwap double, volume bigint, cum_vol bigint, received_at timestamp_ntz")
FUT_SCHEMA = ("symbol string, ts timestamp_ntz, fut_series string, open double, high double, low double, "
              "close double, vwap double, volume bigint, cum_vol bigint, coi bigint, oi bigint, "
              "received_at timestamp_ntz")
DAY = dt.date(2024, 1, 2)


def at(minute, day=DAY):
    return dt.datetime.combine(day, dt.time(9, 15)) + dt.timedelta(minutes=minute)


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def sample(spark):
    late = dt.datetime(2024, 1, 3, 9, 0)
    early = dt.datetime(2024, 1, 2, 16, 0)
    cash = spark.createDataFrame([
        # A symbol with '&', three series of futures, an awkward price and a NULL vwap.
        ("M&M", at(0), 100.0, 101.25, 99.5, 100.1 + 0.2, None, 10, 10, early),
        ("M&M", at(1), 100.0, 101.0, 99.0, 100.0, 100.5, 0, 10, early),
        # A repeated key: the earlier delivery is archived.
        ("M&M", at(2), 100.0, 101.0, 99.0, 100.0, 100.5, 7, 17, late),
        ("M&M", at(2), 100.0, 101.0, 99.0, 100.0, 100.5, 5, 15, early),
        # A symbol named like a number, with F1 only: F2 and F3 copy F1.
        ("1234", at(0), 5.0, 6.0, 4.0, 5.5, 5.2, 3, 3, early),
        ("1234", at(0, dt.date(2024, 1, 3)), 5.0, 6.0, 4.0, 5.5, 5.2, 4, 4, late),
        # A symbol without futures, outside the session (archives keep it).
        ("CASHONLY", at(-5), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1, early),
    ], CASH_SCHEMA)
    fut = spark.createDataFrame([
        ("M&M", at(0), "F1", 100.5, 102.0, 99.0, 101.0, 100.7, 20, 20, 5, 1000, early),
        ("M&M", at(0), "F2", 100.6, 102.0, 99.0, 101.1, 100.8, 2, 2, None, 300, early),
        ("M&M", at(0), "F3", 100.7, 102.0, 99.0, 101.2, 100.9, 1, 1, -1, 50, early),
        ("M&M", at(1), "F1", 100.5, 102.0, 99.0, 101.0, 100.7, 9, 29, 0, 1000, early),
        # A futures-only minute: no cash row, so the wide layout drops it.
        ("M&M", at(9), "F1", 100.5, 102.0, 99.0, 101.0, 100.7, 9, 38, 0, 1000, early),
        ("1234", at(0), "F1", 5.1, 6.1, 4.1, 5.6, 5.3, 8, 8, 1, 80, early),
    ], FUT_SCHEMA)
    return cash, fut


def test_archive_round_trip(spark, scratch):
    cash, fut = sample(spark)
    wide = arch.wide_layout(cash, fut)
    path = os.path.join(scratch, "archive")
    write_archive(wide, path)
    back = read_archive(spark, path)
    cols = ["symbol", *archive_columns()]
    assert back.columns == cols + ["received_at"]
    assert rows_of(back, cols) == rows_of(wide, cols)
    assert back.where(F.col("received_at").isNull()).count() == 0
    # One folder per symbol, the symbol kept as text.
    assert sorted(r.symbol for r in back.select("symbol").distinct().collect()) == ["1234", "CASHONLY", "M&M"]


def test_bars_from_archive(spark, scratch):
    cash, fut = sample(spark)
    path = os.path.join(scratch, "archive")
    write_archive(arch.wide_layout(cash, fut), path)
    back = read_archive(spark, path)

    cash_cols = ["symbol", "ts", "open", "high", "low", "close", "vwap", "volume", "cum_vol"]
    expected_cash = arch.first_delivery(cash, ["symbol", "ts"])
    assert rows_of(archive_cash_bars(back), cash_cols) == rows_of(expected_cash, cash_cols)

    fut_cols = ["symbol", "ts", "fut_series", "open", "high", "low", "close", "vwap",
                "volume", "cum_vol", "coi", "oi"]
    got = rows_of(archive_futures_bars(back), fut_cols)
    kept = (arch.first_delivery(fut, ["symbol", "ts", "fut_series"])
            .join(cash.select("symbol", "ts").distinct(), ["symbol", "ts"], "left_semi"))
    mm = [r for r in got if r[0] == "M&M"]
    assert mm == rows_of(kept.where(F.col("symbol") == "M&M"), fut_cols)
    # The F1-only symbol reads back its F1 bar three times, tagged F1, F2 and F3.
    one = [r for r in got if r[0] == "1234"]
    assert [r[2] for r in one] == ["F1", "F2", "F3"]
    assert len({r[3:] for r in one}) == 1
    assert not [r for r in got if r[0] == "CASHONLY"]

    since = archive_cash_bars(back, start_date="2024-01-03")
    assert rows_of(since, ["symbol", "ts"]) == [("1234", at(0, dt.date(2024, 1, 3)))]


def test_backfill_from_archives(spark, scratch, sf0001):
    from tapeworks.plans import bars as bar_plans
    from tapeworks.sources.tables import read_table

    path = os.path.join(scratch, "archive")
    write_archive(arch.wide_layout(read_table(spark, sf0001, "cash_bars"),
                                   read_table(spark, sf0001, "futures_bars")), path)
    start = "2024-01-03"
    from_archive = bar_plans.backfill_from_archives(spark, sf0001, path, start)
    from_tables = bar_plans.backfill_bars(spark, sf0001, start)
    assert from_archive.columns == from_tables.columns
    cash_a = from_archive.where(F.col("market") == "cash")
    cash_t = from_tables.where(F.col("market") == "cash")
    # An archive keeps each key's first delivery; where that delivery is valid the
    # table path keeps the very same row, where it is not the archive loses the key.
    assert cash_a.count() > 0
    assert cash_a.exceptAll(cash_t).count() == 0
    assert cash_a.where(F.col("ts") < F.lit(start).cast("timestamp_ntz")).count() == 0
    keys = ["market", "symbol", "ts", "fut_series"]
    assert from_archive.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
