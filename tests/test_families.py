"""Declared feature families: order, ownership of columns, and what a new one changes."""

from __future__ import annotations

import datetime as dt
from graphlib import CycleError

import pytest

from tapeworks.plans import families, features
from tapeworks.sinks.keyed import read_stored, upsert_table
from tests.test_jobs import rows_of


def test_bar_families_equal_the_feature_table(spark, sf0001):
    want = features.daily_features_merge(spark, sf0001)
    assert rows_of(families.declared_features(spark, sf0001, families.BAR_FAMILIES).select(*want.columns)) == rows_of(want)


def test_order_of_declarations_makes_no_difference(spark, sf0001, tmp_path):
    parts = families.REPORT_FAMILIES.read_text().split("\n\n")
    backwards = tmp_path / "backwards.toml"
    backwards.write_text("\n\n".join(reversed(parts)))
    assert [f.name for f in families.read_families(backwards)][-1] == "delivery_trend"
    got = families.declared_features(spark, sf0001, backwards)
    assert repr(rows_of(got, sorted(got.columns))) == repr(rows_of(families.declared_feature_families(spark, sf0001), sorted(got.columns)))


def test_a_family_of_ones_own_changes_its_columns_only(spark, sf0001, tmp_path, scratch):
    target, day = f"{scratch}/features", dt.date(2001, 2, 3)
    upsert_table(spark, target, spark.createDataFrame([("OLD", day, 1.5)], "symbol string, trade_date date, other double"), families.KEYS, "trade_date")
    families.write_families(spark, sf0001, families.REPORT_FAMILIES, target)
    before = read_stored(spark, target)
    columns = before.columns
    before = repr(rows_of(before))
    own = tmp_path / "own.toml"
    own.write_text(families.REPORT_FAMILIES.read_text() + """
[turnover]
needs = ["price"]
parameters = { factor = 2 }
sql = "SELECT symbol, trade_date, close * tottrdqty * {factor} AS turnover FROM {features}"
""")
    families.write_families(spark, sf0001, own, target)
    after = read_stored(spark, target)
    assert repr(rows_of(after.select(*columns))) == before and set(after.columns) == {*columns, "turnover"}
    assert rows_of(after.where("symbol = 'OLD'"), ["other", "turnover", "close"]) == [(1.5, None, None)]
    assert after.where("turnover > 0").count() > 0


@pytest.mark.parametrize(("text", "error"), [
    ("[a]\nneeds = ['b']\nsql = 'x'\n[b]\nneeds = ['a']\nsql = 'x'", CycleError), ("[a]\nneeds = ['c']\nsql = 'x'", ValueError), ("[a]", ValueError)])
def test_impossible_declarations_are_refused(tmp_path, text, error):
    (tmp_path / "f.toml").write_text(text)
    with pytest.raises(error):
        families.read_families(tmp_path / "f.toml")


def test_a_column_has_one_owner(spark):
    one = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1)], "symbol string, trade_date date, x int")
    with pytest.raises(ValueError, match="x"):
        families.merged([one, one])
