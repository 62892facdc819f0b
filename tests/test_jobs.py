"""Jobs without one fixed SQL answer: laws, round trips and brute-force checks.

Small tables are built by each test (odd rows included) and stored as a warehouse
folder, so the jobs read them exactly as they read real tables.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tapeworks.operators import ingest
from tapeworks.plans import bars, features, replication, runs
from tapeworks.sinks.first_arrival import apply_first_arrival
from tapeworks.operators.bars import arrival_order
from tapeworks.sinks.keyed import insert_ignore_table, read_stored, upsert_table
from tapeworks.sources import contracts

T0 = dt.datetime(2024, 1, 2, 9, 15)


def store(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


CASH_SCHEMA = ("symbol string, ts timestamp_ntz, open double, high double, low double, close double, "
               "vwap double, volume bigint, cum_vol bigint, received_at timestamp_ntz")
FUT_SCHEMA = ("symbol string, ts timestamp_ntz, fut_series string, open double, high double, low double, "
              "close double, vwap double, volume bigint, cum_vol bigint, coi bigint, oi bigint, "
              "received_at timestamp_ntz")


def bar(symbol, day, minute, volume=10, received=None, close=100.0):
    ts = dt.datetime.combine(day, dt.time(9, 15)) + dt.timedelta(minutes=minute)
    received = received or dt.datetime.combine(day, dt.time(16, 0))
    return (symbol, ts, 100.0, 101.0, 99.0, close, 100.0, volume, volume, received)


# ---- payload parsing ---------------------------------------------------------------------------

def test_payload_parsing_is_strict(spark, scratch):
    # Made-up payload records, each testing one parsing or validity rule.
    schema = ("exchange string, token string, time string, into string, inth string, intl string, "
              "intc string, intvwap string, intv string, v string, intoi string, oi string, stat string, "
              "ssboe string, received_at timestamp_ntz")
    got = dt.datetime(2024, 2, 5, 16, 0)

    def rec(ex, time, o="10.5", v="5", oi=None, coi=None, tok="1"):
        return (ex, tok, time, o, "11.0", "10.0", "10.8", "10.6", v, "100", coi, oi, "Ok", "0", got)

    recs = [
        rec("NSE", "05-02-2024 09:15:00"),              # cash opening minute: kept
        rec("NFO", "05-02-2024 09:15:00", oi="7"),      # futures opening bar: dropped
        rec("NFO", "05-02-2024 09:16:00", oi="7"),      # kept, NULL coi read as 0
        rec("NSE", "05-02-2024 15:29:00"),              # last minute: kept
        rec("NSE", "05-02-2024 15:30:00"),              # after the session
        rec("NSE", "5-02-2024 10:00:00"),               # not dd-MM-yyyy
        rec("NSE", "31-02-2024 10:00:00"),              # no such day
        rec("NSE", "05-02-2024 10:01:00", o="NaN"),     # NaN text
        rec("NSE", "05-02-2024 10:02:00", o=""),        # empty text
        rec("NSE", "05-02-2024 10:03:00", o="0.00"),    # zero price
        rec("NSE", "05-02-2024 10:04:00", v="-3"),      # negative volume
        rec("NFO", "05-02-2024 10:05:00", oi=None),     # futures without open interest
        rec("NSE", "05-02-2024 10:06:00", v="1e3"),     # not a plain decimal
        rec("NSE", "05-02-2024 10:07:00"),              # repeated record: stays repeated
        rec("NSE", "05-02-2024 10:07:00"),
    ]
    store(spark, scratch, "bar_payloads", recs, schema)
    out = bars.normalize_payload_bars(spark, scratch)
    kept = rows_of(out, ["exchange", "ts", "coi"])
    day = dt.date(2024, 2, 5)
    at = lambda h, m: dt.datetime.combine(day, dt.time(h, m))
    assert kept == sorted([("NSE", at(9, 15), 0), ("NFO", at(9, 16), 0), ("NSE", at(15, 29), 0),
                           ("NSE", at(10, 7), 0), ("NSE", at(10, 7), 0)], key=repr)
    assert out.schema["token"].dataType.simpleString() == "bigint"
    rejected = {r["ts"]: r["failed"] for r in bars.rejected_payload_bars(spark, scratch).collect()}
    assert rejected[at(9, 15)] == ["session"]
    assert rejected[at(10, 1)] == ["open"] and rejected[at(10, 3)] == ["open"]
    assert rejected[at(10, 4)] == ["volume"] and rejected[at(10, 5)] == ["oi"]
    assert rejected[at(10, 6)] == ["volume"]
    assert rejected[None] == ["time", "session"]
    assert ingest.PLAIN_NUMBER.startswith("^")


# ---- keyed writes ------------------------------------------------------------------------------

def test_insert_ignore_table_is_idempotent(spark, scratch, sf0001):
    batch = spark.read.parquet(f"{sf0001}/cash_bars.parquet").withColumn("trade_date", F.to_date("ts"))
    path = os.path.join(scratch, "cash_bars")
    first = insert_ignore_table(spark, path, batch, ["symbol", "ts"], "trade_date", arrival_order())
    again = insert_ignore_table(spark, path, batch, ["symbol", "ts"], "trade_date", arrival_order())
    stored = read_stored(spark, path)
    assert again == 0
    assert first == stored.count() == batch.select("symbol", "ts").distinct().count()


def test_first_arrival_table_ignores_batch_cuts_order_and_replays(spark, scratch):
    day = dt.date(2024, 1, 2)
    late = dt.datetime(2024, 1, 5, 10, 0)
    rows = [bar("A", day, 0, 5), bar("A", day, 0, 3), bar("A", day, 0, 9, received=late),
            bar("A", day, 1, 7), bar("B", day, 0, 1, received=late), bar("B", day, 0, 2),
            bar("C", day, 2, None), bar("C", day, 2, 4)]
    df = spark.createDataFrame(rows, CASH_SCHEMA).withColumn("trade_date", F.to_date("ts"))
    keys = ["symbol", "ts"]
    expected = None
    for n, cuts in enumerate([[rows], [rows[:1], rows[1:]], [rows[4:], rows[:4]], [[r] for r in rows[::-1]]]):
        path = os.path.join(scratch, f"t{n}")
        for part in cuts + [cuts[0]]:  # the first batch is replayed at the end
            batch = spark.createDataFrame(part, CASH_SCHEMA).withColumn("trade_date", F.to_date("ts"))
            apply_first_arrival(spark, path, batch, keys, arrival_order(), "trade_date")
        got = rows_of(read_stored(spark, path), ["symbol", "ts", "volume", "received_at"])
        expected = expected or got
        assert got == expected
    want = {("A", 0): 3, ("A", 1): 7, ("B", 0): 2, ("C", 2): 4}
    assert {(s, (ts - dt.datetime.combine(day, dt.time(9, 15))).seconds // 60): v
            for s, ts, v, _ in expected} == want
    assert df.count() == len(rows)


def test_replica_rerun_inserts_nothing(spark, scratch, sf0001):
    target = os.path.join(scratch, "replica")
    first = bars.write_replica(spark, sf0001, target, max_rows_per_file=500)
    again = bars.write_replica(spark, sf0001, target, max_rows_per_file=500)
    assert first > 0 and again == 0
    assert spark.read.parquet(target).count() == bars.replicate_bars_range(spark, sf0001).count()


def test_replication_actions(spark, scratch, sf0001):
    out = replication.write_replication(spark, sf0001, os.path.join(scratch, "second"), ["cash_eod"])
    assert out["cash_eod"] == replication.replicate_tables(spark, sf0001, ["cash_eod"]).count()
    with pytest.raises(ValueError):
        replication.replicate_tables(spark, sf0001, ["cash_eod"], action="merge")


def test_backfill_rerun_inserts_nothing(spark, scratch, sf0001):
    wh = os.path.join(scratch, "wh")
    first = bars.write_backfill(spark, sf0001, wh)
    again = bars.write_backfill(spark, sf0001, wh)
    assert first["cash_bars"] > 0 and again == {"cash_bars": 0, "futures_bars": 0}
    audit = spark.read.parquet(f"{wh}/load_audit")
    assert audit.count() == 4  # two runs, two markets


# ---- reports -----------------------------------------------------------------------------------


def test_late_scope_matches_brute_force(spark, scratch):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4, 5, 8, 9)]
    cutoff = dt.datetime(2024, 1, 9)
    late = dt.datetime(2024, 1, 9, 12, 0)
    rows = [bar(s, d, 0) for s in ("A", "B", "C") for d in days]
    rows += [bar("A", days[1], 3, received=late), bar("A", days[4], 3, received=late),
             bar("B", days[5], 7, received=late), bar("C", days[6], 1, received=late)]
    store(spark, scratch, "cash_bars", rows, CASH_SCHEMA)
    span = 1
    got = {(r["symbol"], r["trade_date"]): r["reason"]
           for r in bars.late_bar_recompute_scope(spark, scratch, cutoff, span).collect()}
    processed_last = max(r[1].date() for r in rows if r[9] < cutoff)
    late_days = {(r[0], r[1].date()) for r in rows if r[9] >= cutoff and r[1].date() <= processed_last}
    want = {}
    for s, d in sorted(late_days):
        own = sorted({r[1].date() for r in rows if r[0] == s})
        for nxt in own[own.index(d) + 1: own.index(d) + 2 + span]:
            want.setdefault((s, nxt), "baseline")
    want.update({k: "late" for k in late_days})
    assert got == want


# ---- feature runs ------------------------------------------------------------------------------

def test_incremental_run_equals_full_run(spark, sf001):
    days = sorted(r["trade_date"] for r in features.cash_summary(spark, sf001).select("trade_date")
                  .distinct().collect())
    start = days[len(days) // 2]
    inc = runs.incremental_feature_run(spark, sf001, start)
    full = runs.materialize_features(spark, sf001, families=("cash", "futures")).where(
        F.col("trade_date") >= F.lit(start))
    assert inc.count() > 0
    assert rows_of(inc, sorted(inc.columns)) == rows_of(full.select(*inc.columns), sorted(inc.columns))


def test_stored_run_equals_merged_table(spark, scratch, sf0001):
    path = os.path.join(scratch, "daily_features")
    cash = spark.read.parquet(f"{sf0001}/cash_bars.parquet")
    fut = spark.read.parquet(f"{sf0001}/futures_bars.parquet")
    inst = spark.read.parquet(f"{sf0001}/instruments.parquet")
    runs.run_materialize(spark, cash, fut, inst, path)
    runs.run_materialize(spark, cash, fut, inst, path)  # a rerun changes nothing
    want = features.daily_features_merge(spark, sf0001)
    got = read_stored(spark, path).select(*want.columns)
    assert rows_of(got) == rows_of(want)


def test_scope_modes(spark, sf0001):
    flagged = {r["symbol"] for r in spark.read.parquet(f"{sf0001}/instruments.parquet").where(
        F.col("sum_gen") == "Yes").na.drop().collect()}
    syms = {r["symbol"] for r in runs.materialize_features(spark, sf0001, runs.UNIVERSE,
                                                           families=("cash",)).collect()}
    assert syms and syms <= flagged
    one = sorted(flagged)[0]
    listed = {r["symbol"] for r in runs.materialize_features(spark, sf0001, runs.LISTED, [one.lower()],
                                                             families=("cash",)).collect()}
    assert listed == {one}
    with pytest.raises(ValueError):
        runs.materialize_features(spark, sf0001, runs.UNIVERSE_INCREMENTAL)


# ---- keyed tables and scheduled jobs ---------------------------------------------------------------

def test_empty_update_then_a_second_one(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1.0)], "symbol string, trade_date date, x double")
    upsert_table(spark, path, rows.limit(0), ["symbol", "trade_date"], "trade_date")
    upsert_table(spark, path, rows, ["symbol", "trade_date"], "trade_date")
    upsert_table(spark, path, rows.limit(0), ["symbol", "trade_date"], "trade_date")
    assert [tuple(r) for r in read_stored(spark, path).select("symbol", "x").collect()] == [("A", 1.0)]


def test_daily_job_starts_empty_and_can_be_rerun(spark, scratch, sf0001):
    wh = os.path.join(scratch, "wh")
    first = runs.run_daily_refresh(spark, sf0001, wh)
    assert first["cash_bars"] > 0
    rejected, report = (spark.read.parquet(f"{wh}/rejected_payloads").count(), spark.read.option("header", True).csv(f"{wh}/reports/missing_data").count())
    again = runs.run_daily_refresh(spark, sf0001, wh)
    assert again["cash_bars"] == again["futures_bars"] == 0
    assert spark.read.parquet(f"{wh}/rejected_payloads").count() == rejected
    assert spark.read.option("header", True).csv(f"{wh}/reports/missing_data").count() == report


def test_contracts_are_named_by_the_bars_own_day(spark, sf0001):
    inst, master = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("instruments", "contract_master"))
    expiry = contracts.expiry_ladder(master, "2024-03-01").agg(F.min("expiry")).first()[0]
    periods = contracts.contract_periods(inst, master).collect()
    seen = []
    for day in (expiry, expiry + dt.timedelta(days=1), dt.date(1999, 1, 1), dt.date(2025, 11, 20)):
        ladder = {(r["symbol"], r["fut_series"]): r["token"] for r in contracts.contract_ladder(inst, master, day).where("token != 0").collect()}
        assert ladder == {(r["symbol"], r["fut_series"]): r["token"] for r in periods if r["until"] >= day and (r["after"] is None or r["after"] < day)}
        seen.append(ladder)
    assert seen[0] != seen[1] and len(seen[3]) < len(seen[0])
