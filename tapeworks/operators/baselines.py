"""Daily profiles and the lagged trailing baselines built on them.

Windows run on daily rows, one per symbol and day, never on minutes: a symbol's
window partition holds at most one row per trading day of its history, bounded by
the calendar rather than by data volume.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.functions.columns import as_int_dec, dec, fraction


def cash_daily_profile(clean: DataFrame) -> DataFrame:
    """Day high, day low, positive traded volume (NULL if none) and bar count."""
    return clean.groupBy("symbol", "trade_date").agg(
        F.max("high").alias("day_high"),
        F.min("low").alias("day_low"),
        F.sum(F.when(F.col("volume") > 0, F.col("volume"))).alias("day_volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def futures_daily_profile(minutes: DataFrame) -> DataFrame:
    """Day volume over all series, the nearest series' range, and mean OI change.

    ``avg_oi_form`` averages positive changes over all the day's minutes, other
    minutes counting as 0; ``avg_oi_cover`` likewise for negative changes.
    """
    return minutes.groupBy("symbol", "trade_date").agg(
        F.sum("t_volume").alias("day_volume"),
        F.max("high").alias("day_high"),
        F.min("low").alias("day_low"),
        F.avg(F.when(F.col("t_coi") > 0, F.col("t_coi")).otherwise(F.lit(0))).alias("avg_oi_form"),
        F.avg(F.when(F.col("t_coi") < 0, F.col("t_coi")).otherwise(F.lit(0))).alias("avg_oi_cover"),
    )


def lagged_frame(span: int = params.DEFAULT_SPAN, gap: int = params.BASELINE_GAP):
    """Rows ``i-span-gap+1 .. i-gap`` of a symbol's days: a trailing mean of ``span``
    days that ends ``gap`` days back (with gap 2, neither today nor yesterday)."""
    return (
        Window.partitionBy("symbol").orderBy("trade_date")
        .rowsBetween(-(span + gap - 1), -gap)
    )


def with_volume_baseline(daily: DataFrame, span: int = params.DEFAULT_SPAN,
                         gap: int = params.BASELINE_GAP,
                         factor: Decimal = params.VOLUME_FACTOR) -> DataFrame:
    """Adds the lagged mean of ``day_volume`` and the per-minute spike threshold.

    Besides the double ``baseline`` and ``smavol``, it keeps the exact frame sum and
    count (``frame_sum``, ``frame_n``) and the day's integer spike floor: with
    ``factor = num / den``, an integral volume exceeds the threshold exactly when
    ``volume * frame_n * den > frame_sum * num``, that is when it exceeds
    ``spike_floor = (frame_sum * num) div (frame_n * den)``. The floor is an exact
    integer division computed once per day, so the per-minute test is one ``long``
    comparison and a volume at the threshold never flips on rounding.
    """
    num, den = fraction(factor)
    w = lagged_frame(span, gap)
    has_base = F.col("frame_n").isNotNull() & (F.col("frame_n") > 0) & (F.col("frame_sum") > 0)
    floor = F.expr(
        f"(cast(frame_sum as decimal(25,0)) * cast({num} as decimal(12,0))) div "
        f"(cast(frame_n as decimal(10,0)) * cast({den} as decimal(20,0)))")
    return (
        daily.withColumn("frame_sum", F.sum("day_volume").over(w))
        .withColumn("frame_n", F.count("day_volume").over(w))
        .withColumn("baseline", F.try_divide(F.col("frame_sum").cast("double"), F.col("frame_n")))
        .withColumn("smavol", F.col("baseline") * F.lit(float(factor)))
        .withColumn("spike_floor", F.when(has_base, floor))
    )


def with_oi_baselines(daily: DataFrame, span: int = params.DEFAULT_SPAN,
                      gap: int = params.BASELINE_GAP) -> DataFrame:
    """Lagged means of the daily build-up and unwinding averages, same frame as volume."""
    w = lagged_frame(span, gap)
    return (
        daily.withColumn("mov_avg_oi_form", F.avg("avg_oi_form").over(w))
        .withColumn("mov_avg_oi_cover", F.avg("avg_oi_cover").over(w))
    )


def threshold_exceeded(volume: Column) -> Column:
    """``volume > smavol`` exactly, for an integral volume against the day's
    ``spike_floor``; False without a baseline."""
    return F.coalesce(volume > F.col("spike_floor"), F.lit(False))


def ratio_sum(volume_sum: Column, factor: Decimal = params.VOLUME_FACTOR, scale: int = 2) -> Column:
    """Sum of ``volume / smavol`` over a set of bars of one day, from their volume sum.

    ``smavol`` is constant within a day, so the sum of ratios is the summed volume
    divided once; computed in decimals and rounded half up to ``scale`` places.
    """
    num, den = fraction(factor)
    q = F.try_divide(
        as_int_dec(volume_sum, 24) * as_int_dec(F.col("frame_n"), 10) * dec(den, 20),
        as_int_dec(F.col("frame_sum"), 25) * dec(num, 12),
    )
    return F.round(q, scale).cast("double")
