"""Reference-data jobs: the symbol universe, feature scopes and the contract ladder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.sources import contracts, universe
from tapeworks.sources.tables import read_table


def flagged_universe(spark: SparkSession, root: str) -> DataFrame:
    """Instruments flagged for feature generation with complete rows."""
    return universe.flagged_universe(read_table(spark, root, "instruments")).select(
        "symbol", "file_symbol", "fut_root", "token", "ordinal")


def universe_slice(spark: SparkSession, root: str, start: int = 0, stop: int = 0) -> DataFrame:
    """Half-open positional slice of the flagged universe by ordinal."""
    return universe.universe_slice(read_table(spark, root, "instruments"), start, stop)


def resolve_feature_scope(spark: SparkSession, root: str, scope: str | None = "Default") -> DataFrame:
    """Symbols covered by a feature run's scope argument."""
    return universe.resolve_scope(read_table(spark, root, "instruments"), scope)


def contract_master_futures(spark: SparkSession, root: str) -> DataFrame:
    """Index and stock futures of the contract master, expiry parsed."""
    return contracts.contract_master_futures(read_table(spark, root, "contract_master"))


def default_as_of(spark: SparkSession, root: str) -> dt.date:
    """The first trading day of the bars, used when no as-of date is given (a scalar)."""
    row = read_table(spark, root, "cash_bars").agg(F.min(F.to_date("ts")).alias("d")).first()
    return row["d"] if row and row["d"] else dt.date.today()


def futures_contract_ladder(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """F1 to F3 contract names and tokens of each futures symbol as of a date."""
    as_of = as_of or default_as_of(spark, root)
    return contracts.contract_ladder(read_table(spark, root, "instruments"),
                                     read_table(spark, root, "contract_master"), as_of)
