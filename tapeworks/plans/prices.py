"""Price series over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeworks import params
from tapeworks.operators import prices
from tapeworks.sources.tables import read_table


def bar_candles(spark: SparkSession, root: str, minutes: int = 15) -> DataFrame:
    """Cash and futures candles of so many minutes; 375 give one for each day."""
    cash, futures = (prices.candles(read_table(spark, root, f"{m}_bars"), m, minutes) for m in ("cash", "futures"))
    return cash.unionByName(futures)


def continuous_futures(spark: SparkSession, root: str) -> DataFrame:
    """One futures price series for each symbol, without jumps where contracts change."""
    return prices.continuous_futures(read_table(spark, root, "futures_eod"))


def absorption_outcomes(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Returns after absorption minutes, by price zone and days after."""
    return prices.absorption_outcomes(read_table(spark, root, "cash_bars"), span)
