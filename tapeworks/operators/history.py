"""Which days a feature run must recompute, and which earlier days it needs for that.

Baselines look back over a number of a symbol's own trading days, so calendar dates can't tell
what to read: a symbol that trades once a week needs more than a year for 60 days. Everything
here runs on one row per symbol and day, whatever number of minutes these have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.operators.bars import is_valid

DAY = ["symbol", "trade_date"]


def own_days(bars: DataFrame, market: str) -> DataFrame:
    """The days on which each symbol has a valid bar."""
    return bars.where(is_valid(market)).select("symbol", F.to_date("ts").alias("trade_date")).distinct()


def _marked(days: DataFrame, some: DataFrame) -> DataFrame:
    """``days`` numbered by symbol in ``at``, with ``mark`` that number if the day is one of ``some``."""
    marked = days.join(some.select(*DAY).distinct().withColumn("_some", F.lit(True)), DAY, "left")
    at = F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date"))
    return marked.withColumn("at", at).withColumn("mark", F.when(F.col("_some"), F.col("at")))


def changed_with_later(days: DataFrame, changed: DataFrame, after: int) -> DataFrame:
    """The changed days, and the ``after`` days that each symbol has next."""
    last = F.max("mark").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return _marked(days, changed).withColumn("last", last).where(F.col("at") - F.col("last") <= after).select(*DAY)


def needed_days(days: DataFrame, wanted: DataFrame, before: int) -> DataFrame:
    """The wanted days, and the ``before`` days that each symbol has ahead of any of them."""
    coming = F.min("mark").over(Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(0, Window.unboundedFollowing))
    return _marked(days, wanted).withColumn("next", coming).where(F.col("next") - F.col("at") <= before).select(*DAY)


def bars_of_days(bars: DataFrame, days: DataFrame) -> DataFrame:
    """The bars, valid or not, of the given symbols and days."""
    kept = days.select(F.col("symbol").alias("_symbol"), F.col("trade_date").alias("_day"))
    return bars.join(kept, (F.col("symbol") == F.col("_symbol")) & (F.to_date("ts") == F.col("_day")), "left_semi")


def bars_for(bars: DataFrame, market: str, wanted: DataFrame, span: int) -> DataFrame:
    """All bars that the features of the wanted days depend on.

    A baseline of ``span`` days ends two days back, so ``span + 1`` earlier days are enough. They
    follow each other without a gap, so features of the wanted days come out as in a full run.
    """
    return bars_of_days(bars, needed_days(own_days(bars, market), wanted, span + 1))
