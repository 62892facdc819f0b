"""Landed payload files and late bars: any order of arrival gives the same tables. All records are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tapeworks.operators import history
from tapeworks.plans import bars, features, runs
from tapeworks.sinks.keyed import read_stored
from tapeworks.sources import universe
from tests.conftest import data_root
from tests.test_jobs import CASH_SCHEMA, FUT_SCHEMA, bar, rows_of, store

BAR = ["symbol", "ts", "fut_series", "close", "volume", "coi", "oi"]


def tables(spark, root):
    return [spark.read.parquet(f"{root}/{t}.parquet") for t in ("instruments", "contract_master")]


@pytest.mark.parametrize("order", ["backwards", "mixed, with repeats"])
def test_any_order_of_files_gives_the_same_tables(spark, scratch, sf0001, order):
    landed = spark.read.parquet(f"{sf0001}/landed_payloads.parquet").cache()
    names = sorted(r[0] for r in landed.select("file_name").distinct().collect())
    runs_of = [names[12:], names[7:12], names[:7]]
    if order != "backwards":
        random.Random(1).shuffle(names)
        runs_of = [names[:6], names[6:], names[3:9]]
    for files in runs_of:
        got = bars.land_payloads(spark, landed.where(F.col("file_name").isin(files)), *tables(spark, sf0001), scratch)
    want = bars.load_landed_bars(spark, sf0001).cache()
    assert want.where("state = 'held'").count() > 0
    for market, state, table in (("cash", "stored", "cash_bars"), ("futures", "stored", "futures_bars"), ("futures", "held", None)):
        stored = bars.stored_bars(spark, scratch, table) if table else bars.held_back(spark, scratch)
        columns = [c for c in BAR if c in stored.columns]
        assert rows_of(stored, columns) == rows_of(want.where((F.col("market") == market) & (F.col("state") == state)), columns)
    rejected = spark.read.parquet(f"{scratch}/rejected_payloads")
    assert rejected.where("size(failed) > 0 and file_name like '%.json'").count() == rejected.count() > 0
    assert got["missing_data"] == spark.read.option("header", True).csv(f"{scratch}/reports/missing_data").count()


def test_a_broken_date_moves_nothing_and_a_part_of_the_list_appends(spark, scratch, sf0001):
    landed = spark.read.parquet(f"{sf0001}/bar_payloads.parquet")
    odd = landed.where("exchange = 'NSE'").limit(1).withColumns({"time": F.lit("04-01-1999 10:00:00"), "intc": F.lit("NaN")})
    instruments, master = tables(spark, sf0001)
    only_cash = landed.where("exchange = 'NSE'").union(odd)
    half = instruments.count() // 2
    got = bars.land_payloads(spark, only_cash, instruments, master, scratch, stop=half)  # no futures table yet, none landed
    assert got["changed"].agg(F.min("trade_date")).first()[0].year == 2024 and got["futures_bars"] == 0
    again = bars.land_payloads(spark, only_cash, instruments, master, scratch, start=half)
    assert got["cash_bars"] > 0 < again["cash_bars"]
    assert spark.read.option("header", True).csv(f"{scratch}/reports/missing_data").count() == got["missing_data"] + again["missing_data"]
    listed = [universe.list_slice(instruments, a, b).select("symbol") for a, b in ((0, half), (half, 0))]
    assert rows_of(listed[0].union(listed[1])) == rows_of(instruments.select("symbol")) and listed[0].count() == half
    assert universe.list_slice(instruments, 0, 10**6).count() == instruments.count()


def test_days_before_and_after(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 21)]
    table = spark.createDataFrame([(s, d) for s in "AB" for d in days], "symbol string, trade_date date")
    some = spark.createDataFrame([("A", days[4]), ("A", days[15]), ("A", days[4])], "symbol string, trade_date date")
    numbers = lambda df: sorted((r[0], r[1].day - 1) for r in df.collect())
    assert numbers(history.changed_with_later(table, some, 3)) == [("A", i) for i in (4, 5, 6, 7, 15, 16, 17, 18)]
    assert numbers(history.needed_days(table, some, 3)) == [("A", i) for i in (1, 2, 3, 4, 12, 13, 14, 15)]


def weekly(spark, root, late=(), days=700):
    """A symbol that trades daily and one that trades once a week, over two years."""
    first, draw = dt.date(2022, 1, 3), random.Random(3)
    rows = [bar(s, first + dt.timedelta(days=d), m, draw.choice((0, 1, 10, 900)) if s == "RARE" else draw.randrange(1, 50)) for s, step in (("RARE", 7), ("DAILY", 1))
            for d in range(0, days, step) for m in (1, 200, 350)]
    rows += [bar("RARE", first + dt.timedelta(days=d), 9, volume, dt.datetime(2024, 6, 1)) for d, volume in late]
    store(spark, root, "cash_bars", rows, CASH_SCHEMA)
    store(spark, root, "futures_bars", [(r[0], r[1], s, *r[2:9], draw.randrange(-30, 30), 500, r[9]) for r in rows for s in ("F1", "F2")], FUT_SCHEMA)


def test_incremental_equals_full_for_rarely_traded_symbols(spark, scratch):
    weekly(spark, scratch)
    start = dt.date(2023, 11, 1)
    full = features.merged_daily_features(spark, scratch).where(F.col("trade_date") >= F.lit(start))
    part = runs.incremental_feature_run(spark, scratch, start)
    columns = sorted(part.columns)
    assert rows_of(part, columns) == rows_of(full, columns) and part.where("symbol = 'RARE'").count() >= 4


def test_late_bars_change_only_what_depends_on_them(spark, scratch):
    # one late bar on a day there was, one on a new day without volume
    weekly(spark, scratch, late=[(70, 500), (73, 0)])
    values = ["symbol", "trade_date", "day_volume", "baseline", "spk_t_vr", "l30_volume"]
    full = rows_of(runs.day_signals(spark.read.parquet(f"{scratch}/cash_bars.parquet"), 5), values)
    for cutoff in (dt.datetime(2024, 5, 1), dt.datetime(2022, 2, 1), dt.datetime(2025, 1, 1), dt.datetime(2000, 1, 1)):
        assert rows_of(runs.refresh_late_bars(spark, scratch, cutoff, 5), values) == full
    change = runs.refresh_late_bars(spark, scratch, dt.datetime(2024, 5, 1), 5).where("change != 'same'").collect()
    first = dt.date(2022, 1, 3) + dt.timedelta(days=70)
    assert {r["symbol"] for r in change} == {"RARE"} and {r["change"] for r in change} == {"new", "changed"}
    assert all(first <= r["trade_date"] <= first + dt.timedelta(days=7 * 7) for r in change)


def test_stored_features_after_late_bars_equal_a_full_run(spark, scratch):
    weekly(spark, f"{scratch}/all", late=[(21, 500), (24, 0)], days=70)
    late = F.col("received_at") >= F.lit(dt.datetime(2024, 5, 1))
    wh = f"{scratch}/wh"
    for part in (~late, late):
        changed = []
        for market, keys in (("cash", bars.CASH_KEYS), ("futures", bars.FUTURES_KEYS)):
            rows = spark.read.parquet(f"{scratch}/all/{market}_bars.parquet").where(part).withColumn("trade_date", F.to_date("ts"))
            bars.insert_ignore_table(spark, f"{wh}/{market}_bars", rows, keys, "trade_date")
            changed.append(rows.select(F.lit(market).alias("market"), "symbol", "trade_date").distinct())
        runs.refresh_days(spark, wh, changed[0].union(changed[1]), span=5, sd_rolling=4)
    want = features.merged_daily_features(spark, f"{scratch}/all", 5, 4)
    columns = sorted(want.columns)
    assert rows_of(read_stored(spark, f"{wh}/daily_features"), columns) == rows_of(want, columns)


def test_a_stored_day_is_one_file(spark, scratch):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(5)]
    rows = spark.createDataFrame([bar(s, d, m) for s in "ABC" for d in days for m in range(20)], CASH_SCHEMA).withColumn("trade_date", F.to_date("ts"))
    assert bars.insert_ignore_table(spark, f"{scratch}/bars", rows, bars.CASH_KEYS, "trade_date") == rows.count()
    runs.upsert_table(spark, f"{scratch}/features", rows.groupBy("symbol", "trade_date").count(), runs.KEYS, "trade_date")
    for name in ("bars", "features"):
        assert len(spark.read.parquet(f"{scratch}/{name}").inputFiles()) == len(days)


def test_folders_are_listed_in_few_tasks(spark, scratch):
    days = 600
    rows = spark.range(days).selectExpr("id", "date_add(date'2020-01-01', cast(id as int)) as trade_date")
    bars.insert_ignore_table(spark, f"{scratch}/table", rows, ["id"], "trade_date")
    spark.sparkContext.setJobGroup(scratch, "reading a table of many days")
    assert read_stored(spark, f"{scratch}/table").count() == days
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages if s) < days / 2


def test_new_features_are_computed_once(spark, scratch):
    days = spark.createDataFrame([(s, dt.date(2024, 1, 2)) for s in "ABCD"], "symbol string, trade_date date")
    days.withColumn("x", F.lit(1)).write.partitionBy("trade_date").parquet(scratch + "/table")
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def value(symbol):
        seen.add(1)
        return 2

    rows = days.where("symbol < 'D'").repartition(2).select("symbol", "trade_date", value("symbol").alias("x"))
    found = runs.with_lost_rows(spark, scratch + "/table", rows, days)
    assert rows_of(found, ["symbol", "x"]) == [("A", 2), ("B", 2), ("C", 2), ("D", None)] and seen.value == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_feature_table_equals_a_full_run(spark, folder):
    root = f"{data_root()}/{folder}"
    want = features.daily_features_merge(spark, root)
    columns = sorted(want.columns)
    found = runs.stored_feature_refresh(spark, root)
    assert rows_of(found, columns) == rows_of(want, columns)
