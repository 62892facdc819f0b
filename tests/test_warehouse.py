"""Declared tables, landed reports and archives: what the jobs write, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

from tapeworks.operators import archive as arch
from tapeworks.plans import bars, replication
from tapeworks.sinks.keyed import insert_ignore_table, read_stored, upsert_table
from tapeworks.sources import archives, schemas
from tests.test_jobs import CASH_SCHEMA, FUT_SCHEMA, bar, rows_of

DAY = dt.date(2024, 1, 2)


def future(symbol, day, minute, series="F1", volume=10, close=100.0):
    row = bar(symbol, day, minute, volume, close=close)
    return (*row[:2], series, *row[2:9], None, 7, row[9])


def test_missing_tables_are_created_empty_and_take_rows(spark, scratch):
    assert sorted(schemas.create_tables(spark, scratch)) == sorted(schemas.TABLES)
    assert schemas.create_tables(spark, scratch) == []
    path = f"{scratch}/cash_bars"
    assert read_stored(spark, path).count() == 0
    rows = spark.createDataFrame([bar("A", DAY, 0), bar("A", DAY, 1)], CASH_SCHEMA).withColumn("trade_date", F.to_date("ts"))
    assert insert_ignore_table(spark, path, rows, ["symbol", "ts"], "trade_date") == 2
    assert insert_ignore_table(spark, path, rows, ["symbol", "ts"], "trade_date") == 0
    assert spark.read.schema(schemas.schema_of("cash_bars")).parquet(path).count() == 2
    features = spark.createDataFrame([("A", DAY, 1.5)], "symbol string, trade_date date, x double")
    for _ in range(2):
        upsert_table(spark, f"{scratch}/daily_features", features, ["symbol", "trade_date"], "trade_date")
    assert rows_of(read_stored(spark, f"{scratch}/daily_features"), ["symbol", "trade_date", "x"]) == [("A", DAY, 1.5)]


def test_series_archives_restore_every_minute(spark, scratch):
    rows = [future("M&M", DAY, 0), future("M&M", DAY, 0, volume=20), future("M&M", DAY, 5, "F2", close=float("nan")), future("B-1", DAY, 9)]
    kept = arch.series_layout(spark.createDataFrame(rows, FUT_SCHEMA))
    bars.write_series_archive(kept, f"{scratch}/series")
    columns = ["symbol", "ts", "fut_series", *arch.FUTURES_ARCHIVE]
    back = archives.read_series_archive(spark, f"{scratch}/series").select(*columns)
    assert back.count() == 3
    assert repr(rows_of(back)) == repr(rows_of(kept.withColumnRenamed("dt", "ts").select(*columns)))


def test_archive_is_the_same_however_bars_arrive(spark, scratch):
    cash = spark.createDataFrame([bar("A", DAY, m) for m in range(3)], CASH_SCHEMA).withColumn("trade_date", F.to_date("ts"))
    futures = spark.createDataFrame([future("A", DAY, m) for m in (0, 2)], FUT_SCHEMA).withColumn("trade_date", F.to_date("ts"))
    tables = {"cash_bars": (cash, ["symbol", "ts"]), "futures_bars": (futures, ["symbol", "ts", "fut_series"])}
    found = []
    for order in (["cash_bars", "futures_bars"], ["futures_bars", "cash_bars"]):
        warehouse = f"{scratch}/{order[0]}-first"
        for name in order:
            rows, keys = tables[name]
            insert_ignore_table(spark, f"{warehouse}/{name}", rows, keys, "trade_date")
            bars.refresh_archive(spark, warehouse, rows)
        found.append(rows_of(archives.read_archive(spark, f"{warehouse}/archive").drop("received_at")))
    assert found[0] == found[1] and len(found[0]) == 3
    assert [r[archives.archive_columns().index("F1_oi") + 1] for r in sorted(found[0], key=lambda r: r[1])] == [7, None, 7]


def test_replacing_overwrites_what_the_target_has(spark, scratch):
    first, later = bar("A", DAY, 0, 10), bar("A", DAY, 0, 30, dt.datetime(2024, 1, 3))
    for folder, rows in (("old", [first]), ("new", [first, later])):
        spark.createDataFrame(rows, CASH_SCHEMA).write.parquet(f"{scratch}/{folder}/cash_bars.parquet")
    volumes = []
    for folder, action in (("old", "skip"), ("new", "skip"), ("new", "replace")):
        replication.write_replication(spark, f"{scratch}/{folder}", f"{scratch}/copy", ["cash_bars"], action=action)
        volumes.append(rows_of(read_stored(spark, f"{scratch}/copy/cash_bars"), ["nse_symbol", "volume"]))
    assert volumes == [[("A", 10)], [("A", 10)], [("A", 30)]]


def test_replicated_dates_include_both_ends(spark, sf0001):
    for table, column in (("cash_bars", "ts"), ("cash_eod", "trade_date")):
        rows = replication.replicate_tables(spark, sf0001, [table])
        days = sorted(r[0] for r in rows.select("trade_day").distinct().collect())
        part = replication.replicate_tables(spark, sf0001, [table], days[1], days[-2])
        assert sorted(r[0] for r in part.select("trade_day").distinct().collect()) == days[1:-1]
        assert part.count() == rows.where(F.col("trade_day").between(days[1], days[-2])).count()
        if column == "ts":
            assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in part._jdf.queryExecution().toString()
