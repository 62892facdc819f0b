"""Nested payload files and written times, on made-up files with broken parts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapeworks.functions.times import read_time
from tapeworks.plans import bars
from tapeworks.sources.payload_files import read_payload_files


def test_broken_records_are_kept_with_their_file(spark, tmp_path):
    (tmp_path / "u1").mkdir()
    (tmp_path / "u1" / "a.json").write_text(
        '{"exchange": "NSE", "token": "1", "bars": [{"time": "02-01-2024 10:00:00", "intc": "5.5", "v": 7}, "lost", {"time": "02-01-2024 10:01:00"}, 3]}\n'
        '{"exchange": "NSE", "token": "2", "bars": [{"ti\n{"exchange": "NFO", "token": "3", "bars": []}\n')
    (tmp_path / "b.json").write_text('{"exchange": "NFO", "token": "4", "bars": [{"oi": "9", "new": {"x": 1}}]}\n')
    got = sorted((r["file_name"], r["token"] or "", r["time"] or "", r["intc"], r["v"], r["broken"]) for r in read_payload_files(spark, str(tmp_path)).collect())
    assert got == sorted([
        ("u1/a.json", "1", "02-01-2024 10:00:00", "5.5", "7", None), ("u1/a.json", "1", "02-01-2024 10:01:00", None, None, None),
        ("u1/a.json", "1", "", None, None, "lost"), ("u1/a.json", "1", "", None, None, "3"),
        ("u1/a.json", "", "", None, None, '{"exchange": "NSE", "token": "2", "bars": [{"ti'), ("b.json", "4", "", None, None, None)])


@pytest.mark.parametrize(("text", "want"), [
    ("2024-02-03 10:15:00", (2024, 2, 3, 10, 15)), ("03-02-2024 10:15", (2024, 2, 3, 10, 15)), ("03/02/2024 10:15:59", (2024, 2, 3, 10, 15, 59)),
    ("2024-02-03T10:15:00.000001", (2024, 2, 3, 10, 15)), ("31-02-2024 10:15", None), ("2024-13-01 10:15", None), ("-", None), ("", None), (None, None),
    ("03-02-24 10:15", None), ("03-02-2024 10:15\n", None), ("03-02-2024 10:15:60", None)])
def test_times_in_several_forms(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(read_time(F.col("t"))).first()[0]
    assert got == (want and dt.datetime(*want))


def test_appending_reads_older_dates_the_same_way(spark, tmp_path):
    folder = tmp_path / "symbol=007"
    folder.mkdir()
    (folder / "old.csv").write_text("dt,close\n05-03-2024 15:29,1.0\n-,2.0\n")
    pull = spark.createDataFrame([("007", dt.datetime(2024, 3, d, 10), 3.0) for d in (4, 5, 6)], "symbol string, dt timestamp_ntz, close double")
    assert bars.append_archive(spark, str(tmp_path), pull) == 1
