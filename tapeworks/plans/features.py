"""Feature jobs over a warehouse folder: cash and futures families and their views.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.operators import cash, futures
from tapeworks.sinks.keyed import evolve_schema, merge_columns
from tapeworks.sources.tables import read_table

KEYS = ["symbol", "trade_date"]


def _cash(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cash_bars")


def _fut(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "futures_bars")


# ---- cash ---------------------------------------------------------------------------

def cash_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: high, low, positive volume and count of the cleaned bars."""
    return cash.daily_profile(_cash(spark, root))


def cash_volume_baseline(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per symbol and day: lagged trailing-mean volume baseline and spike threshold."""
    return cash.volume_baseline(_cash(spark, root), span)


def cash_volume_spikes(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per kept minute: volume against the day's threshold, spike flags by zone."""
    return cash.volume_spikes(_cash(spark, root), span)


def cash_daily_spikes(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per kept day: spike counts and summed intensity in total, by zone and by half."""
    return cash.daily_spikes(_cash(spark, root), span)


def cash_absorption_events(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Minutes with a volume spike on a very narrow bar."""
    return cash.absorption_events(_cash(spark, root), span)


def cash_absorption_summary(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per kept day: absorption counts, times, mean closes and volume."""
    return cash.absorption_summary(_cash(spark, root), span)


def cash_closing_activity(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per kept day: volume, spikes and absorption in the closing hour."""
    return cash.closing_activity(_cash(spark, root), span)


def cash_minute_features(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN,
                         symbols: list[str] | None = None, fetch_date=None) -> DataFrame:
    """The 39 per-minute cash signal columns."""
    return cash.cash_features(_cash(spark, root), span, symbols, fetch_date)


def cash_summary(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN,
                 symbols: list[str] | None = None, fetch_date=None, insert_date=None) -> DataFrame:
    """The flagship: 24 daily cash measures per symbol and day."""
    return cash.cash_summary(_cash(spark, root), span, symbols, fetch_date, insert_date)


def cash_features_with_warmup(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per-minute cash features keeping warm-up days, with date and time columns."""
    return cash.cash_features_with_warmup(_cash(spark, root), span)


# ---- futures ------------------------------------------------------------------------

def futures_consolidated_minutes(spark: SparkSession, root: str) -> DataFrame:
    """One row per futures symbol and minute: F1 prices, totals over all series."""
    return futures.consolidated(_fut(spark, root))


def futures_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: total volume, F1 range, mean positive and negative OI change."""
    return futures.daily_profile(_fut(spark, root))


def futures_volume_baseline(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per symbol and day: spike threshold and lagged OI baselines."""
    return futures.volume_baseline(_fut(spark, root), span)


def futures_oi_events(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Minutes of open-interest build-up or unwinding between 1% and 10%."""
    return futures.oi_events(_fut(spark, root), span)


def futures_daily_oi_summary(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per symbol and day: summed build-up and unwinding percentages by zone."""
    return futures.daily_oi_summary(_fut(spark, root), span)


def futures_daily_spikes(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per symbol and day: summed spike intensity and closing-hour volume."""
    return futures.daily_spikes(_fut(spark, root), span)


def futures_minute_features(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN,
                            symbols: list[str] | None = None, fetch_date=None) -> DataFrame:
    """The 38 per-minute futures signal columns."""
    return futures.futures_features(_fut(spark, root), span, symbols, fetch_date)


def futures_summary(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN,
                    symbols: list[str] | None = None, fetch_date=None, insert_date=None) -> DataFrame:
    """Nineteen daily futures measures per symbol and day."""
    return futures.futures_summary(_fut(spark, root), span, symbols, fetch_date, insert_date)


# ---- the wide daily table -----------------------------------------------------------

FEATURE_COLUMNS = (KEYS + cash.SUMMARY_COLUMNS[2:] + futures.SUMMARY_COLUMNS[2:]
                   + futures.ROLLING_COLUMNS)


def feature_table_schema(spark: SparkSession, root: str) -> DataFrame:
    """Empty wide table with all 45 columns (keys, cash, futures and rolling families)."""
    c = cash_summary(spark, root).where(F.lit(False))
    f = futures_summary(spark, root).where(F.lit(False))
    r = futures.rolling_summary(f.select(*KEYS, "f_spk_t_svr", "f_l30_volume")).where(F.lit(False))
    return merge_columns(merge_columns(c, f, KEYS), r, KEYS).select(*FEATURE_COLUMNS)


def merged_daily_features(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN,
                          sd_rolling: int = params.DEFAULT_SD_ROLLING) -> DataFrame:
    """Cash, futures and rolling families merged per symbol and day.

    Families are applied in order by column-wise upsert, so each overwrites only its
    own columns; the rolling family reads the table as the two earlier families
    left it.
    """
    table = merge_columns(cash_summary(spark, root, span), futures_summary(spark, root, span), KEYS)
    return futures.with_rolling(table, sd_rolling)


def daily_features_merge(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN,
                         sd_rolling: int = params.DEFAULT_SD_ROLLING) -> DataFrame:
    """The 45-column daily feature table."""
    return merged_daily_features(spark, root, span, sd_rolling).select(*FEATURE_COLUMNS)


def futures_rolling_summary(spark: SparkSession, root: str, sd_rolling: int = params.DEFAULT_SD_ROLLING,
                            span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Rolling mean and deviation of futures spike intensity and closing volume,
    over the rows of the merged daily feature table."""
    table = merge_columns(cash_summary(spark, root, span), futures_summary(spark, root, span), KEYS)
    return futures.rolling_summary(table, sd_rolling)


def evolve_feature_schema(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """A keys-only feature table (every cleaned cash symbol-day) gains the cash
    family's columns, then the family is upserted: days the family does not cover
    (warm-up days) read NULL."""
    from tapeworks.operators.bars import clean_cash_bars

    keys_only = clean_cash_bars(_cash(spark, root)).select(*KEYS).distinct()
    family = cash_summary(spark, root, span)
    evolved = evolve_schema(keys_only, family.schema)
    return merge_columns(evolved, family, KEYS).select(*family.columns)
