"""Legacy feature jobs: bar-level baselines, adaptive spikes and old summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeworks import params
from tapeworks.operators import cash, legacy
from tapeworks.operators.bars import clean_cash_bars
from tapeworks.sources.tables import read_table

# Default absorption limit of the midpoint form, in percent of the bar's midpoint:
# the same width as the current narrow-range limit of 0.1 on (high - low) / (high + low).
DEFAULT_RANGE_THRS = 0.2


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cash_bars")


def day_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned cash bar with its own symbol's day high and low."""
    return legacy.with_day_extremes(clean_cash_bars(_bars(spark, root))).select(
        "symbol", "ts", "day_high", "day_low")


def bar_volume_sma(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Each cash bar's volume against the mean of itself and up to span preceding bars."""
    return legacy.bar_volume_sma(_bars(spark, root), span).select(
        "symbol", "ts", "volume", "smavolume", "volume_ratio")


def adaptive_spikes(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN,
                    k=params.ADAPTIVE_K) -> DataFrame:
    """Bars whose ratio exceeds k times the moving average of their own ratio."""
    return legacy.adaptive_spikes(_bars(spark, root), span, k).select(
        "symbol", "ts", "volume_ratio", "emavol_ratio", "spike")


def midpoint_absorption(spark: SparkSession, root: str, range_thrs: float = DEFAULT_RANGE_THRS,
                        span: int = params.DEFAULT_SPAN, k=params.ADAPTIVE_K) -> DataFrame:
    """Adaptive spikes on bars narrow relative to their midpoint."""
    return legacy.midpoint_absorption(_bars(spark, root), range_thrs, span, k).select(
        "symbol", "ts", "range_m", "absorption", "mid_zone", "close")


def bar_sma_features(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Bar-level moving-average volume, ratio, smoothed ratio and zones."""
    return legacy.bar_sma_features(_bars(spark, root), span)


def adaptive_features(spark: SparkSession, root: str, range_thrs: float = DEFAULT_RANGE_THRS,
                      span: int = params.DEFAULT_SPAN) -> DataFrame:
    """The 41 legacy per-minute columns."""
    return legacy.adaptive_features(_bars(spark, root), range_thrs, span)


def legacy_daily_summary(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Nineteen integer cash measures per symbol and day, variants v2 and v3."""
    return legacy.legacy_daily_summary(_bars(spark, root), span)


def cash_features_with_warmup(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per-minute cash features that keep warm-up days."""
    return cash.cash_features_with_warmup(_bars(spark, root), span)
