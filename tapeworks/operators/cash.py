"""Cash-market volume-spike and absorption features, per minute and per day.

Plan: cleaned bars (hash-partitioned by symbol and day) -> daily profile -> lagged
baseline window on daily rows -> join the daily context back to the minutes ->
per-minute signals -> daily roll-up. The only wide shuffle is the one in bar
cleaning; the daily side is one row per symbol and day, and adaptive execution
broadcasts it when it is measured small enough.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.operators import baselines, signals
from tapeworks.operators.bars import clean_cash_bars, raw_restrict
from tapeworks.operators.signals import flag, in_zone

MINUTE_COLUMNS = [
    "symbol", "ts", "open", "high", "low", "close", "volume",
    "day_high", "day_low", "day_range", "smavol", "volume_ratio",
    "ls", "hs", "lh", "hh", "small_rng",
    "spk_t_vr", "spk_l_vr", "spk_m_vr", "spk_h_vr", "vol_l_i", "vol_h_i",
    "spk_t_svr", "spk_l_svr", "spk_m_svr", "spk_h_svr",
    "srlv_i", "srlv_time", "low_srlv_i", "high_srlv_i",
    "low_srlv_time", "low_srlv_close_i", "high_srlv_time", "high_srlv_close_i",
    "l30_volume_i", "spk_t_l30", "srlv_l30", "srlv_volume_i",
]

SUMMARY_COLUMNS = [
    "symbol", "trade_date",
    "spk_t_vr", "spk_l_vr", "spk_m_vr", "spk_h_vr",
    "spk_t_svr", "spk_l_svr", "spk_m_svr", "spk_h_svr", "vol_spk_l", "vol_spk_h",
    "srlv", "srlv_time", "low_srlv", "low_srlv_time", "high_srlv", "high_srlv_time",
    "low_srlv_close", "high_srlv_close", "l30_volume", "srlv_volume", "spk_t_l30", "srlv_l30",
]


def daily_context(clean: DataFrame, span: int = params.DEFAULT_SPAN,
                  factor: Decimal = params.VOLUME_FACTOR) -> DataFrame:
    """Per symbol and day: range, positive volume and the lagged volume baseline."""
    daily = baselines.cash_daily_profile(clean)
    return (
        baselines.with_volume_baseline(daily, span, factor=factor)
        .withColumn("day_range", F.col("day_high") - F.col("day_low"))
    )


def _context_columns() -> list[str]:
    return ["symbol", "trade_date", "day_high", "day_low", "day_range",
            "baseline", "smavol", "frame_sum", "frame_n", "spike_floor"]


def signal_bars(bars: DataFrame, span: int = params.DEFAULT_SPAN, symbols: list[str] | None = None,
                fetch_date=None, keep_warmup: bool = False,
                factor: Decimal = params.VOLUME_FACTOR,
                narrow_limit: float = params.NARROW_RANGE_LIMIT,
                closing_hour: int = params.CLOSING_HOUR) -> DataFrame:
    """Cleaned cash minutes with their daily context and every per-minute signal.

    ``symbols`` (None for all) and ``fetch_date`` bound the history before the
    windows run. Days without a positive threshold are dropped unless
    ``keep_warmup``. Internal boolean helpers start with an underscore.
    """
    clean = clean_cash_bars(raw_restrict(bars, symbols, fetch_date))
    ctx = daily_context(clean, span, factor).select(*_context_columns())
    df = clean.join(ctx, ["symbol", "trade_date"], "left")
    if not keep_warmup:
        df = df.where(F.col("smavol").isNotNull() & (F.col("smavol") != 0))
    zones = signals.zone_flags()
    df = df.withColumns({
        "volume_ratio": signals.volume_ratio(),
        **zones,
        "small_rng": signals.narrow_range(narrow_limit),
        "_spike": baselines.threshold_exceeded(F.col("volume")),
        "_closing": signals.in_closing_hour("ts", closing_hour),
    })
    spike = F.col("_spike")
    narrow = signals.is_true(F.col("small_rng"))
    df = df.withColumns({
        "_z_l": in_zone("l"), "_z_m": in_zone("m"), "_z_h": in_zone("h"),
        "_lh": signals.is_true(F.col("lh")), "_hh": signals.is_true(F.col("hh")),
    })
    df = df.withColumns({
        "spk_t_vr": flag(spike),
        "spk_l_vr": flag(spike & F.col("_z_l")),
        "spk_m_vr": flag(spike & F.col("_z_m")),
        "spk_h_vr": flag(spike & F.col("_z_h")),
        "vol_l_i": ratio_or_zero(spike & F.col("_lh")),
        "vol_h_i": ratio_or_zero(spike & F.col("_hh")),
        "spk_t_svr": ratio_or_zero(spike),
        "spk_l_svr": ratio_or_zero(spike & F.col("_z_l")),
        "spk_m_svr": ratio_or_zero(spike & F.col("_z_m")),
        "spk_h_svr": ratio_or_zero(spike & F.col("_z_h")),
        "_srlv": spike & narrow,
        "_low_srlv": spike & F.col("_z_l") & narrow,
        "_high_srlv": spike & F.col("_z_h") & narrow,
    })
    df = df.withColumns({
        "srlv_i": flag(F.col("_srlv")),
        "srlv_time": F.when(F.col("_srlv"), signals.hhmm()),
        "low_srlv_i": flag(F.col("_low_srlv")),
        "high_srlv_i": flag(F.col("_high_srlv")),
        "low_srlv_time": F.when(F.col("_low_srlv"), signals.hhmm()),
        "low_srlv_close_i": F.when(F.col("_low_srlv"), F.col("close")),
        "high_srlv_time": F.when(F.col("_high_srlv"), signals.hhmm()),
        "high_srlv_close_i": F.when(F.col("_high_srlv"), F.col("close")),
        "l30_volume_i": F.when(F.col("_closing"), F.col("volume")).otherwise(F.lit(0)),
        "spk_t_l30": flag(F.col("_closing") & spike),
        "srlv_l30": flag(F.col("_closing") & F.col("_srlv")),
        "srlv_volume_i": F.when(F.col("_srlv"), F.col("volume")).otherwise(F.lit(0)),
    })
    return df


def ratio_or_zero(cond: F.Column) -> F.Column:
    return F.when(cond, F.col("volume_ratio")).otherwise(F.lit(0.0))


def vol_sum(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, F.col("volume")).otherwise(F.lit(0)))


def cash_features(bars: DataFrame, span: int = params.DEFAULT_SPAN, symbols: list[str] | None = None,
                  fetch_date=None, **kw) -> DataFrame:
    """The 39 per-minute cash signal columns, warm-up days dropped."""
    return signal_bars(bars, span, symbols, fetch_date, **kw).select(*MINUTE_COLUMNS)


def cash_features_with_warmup(bars: DataFrame, span: int = params.DEFAULT_SPAN,
                              symbols: list[str] | None = None, fetch_date=None) -> DataFrame:
    """Per-minute features that keep the warm-up days, plus date and time columns.

    Without a baseline a day has NULL threshold and ratio, and every spike is 0.
    """
    df = signal_bars(bars, span, symbols, fetch_date, keep_warmup=True)
    cols = MINUTE_COLUMNS[:2] + ["date", "time"] + MINUTE_COLUMNS[2:]
    return (
        df.withColumn("date", F.col("trade_date"))
        .withColumn("time", F.date_format("ts", "HH:mm:ss"))
        .select(*cols)
    )


def _ordered_times(col: str) -> F.Column:
    return F.expr(f"listagg({col}, ', ') WITHIN GROUP (ORDER BY ts)")


def rollup(signal: DataFrame) -> DataFrame:
    """The 22 daily cash measures from signal bars (output of :func:`signal_bars`).

    Sums of ratios are computed once per day from summed volumes (the threshold is
    constant within a day); times are joined in time order; mean closes are rounded
    half to even.
    """
    spike = F.col("_spike")
    agg = signal.groupBy("symbol", "trade_date").agg(
        F.max("frame_sum").alias("frame_sum"),
        F.max("frame_n").alias("frame_n"),
        F.sum("spk_t_vr").alias("spk_t_vr"),
        F.sum("spk_l_vr").alias("spk_l_vr"),
        F.sum("spk_m_vr").alias("spk_m_vr"),
        F.sum("spk_h_vr").alias("spk_h_vr"),
        vol_sum(spike).alias("_v_t"),
        vol_sum(spike & F.col("_z_l")).alias("_v_l"),
        vol_sum(spike & F.col("_z_m")).alias("_v_m"),
        vol_sum(spike & F.col("_z_h")).alias("_v_h"),
        vol_sum(spike & F.col("_lh")).alias("_v_lh"),
        vol_sum(spike & F.col("_hh")).alias("_v_hh"),
        F.sum("srlv_i").alias("srlv"),
        _ordered_times("srlv_time").alias("srlv_time"),
        F.sum("low_srlv_i").alias("low_srlv"),
        _ordered_times("low_srlv_time").alias("low_srlv_time"),
        F.sum("high_srlv_i").alias("high_srlv"),
        _ordered_times("high_srlv_time").alias("high_srlv_time"),
        F.bround(F.avg("low_srlv_close_i"), 0).cast("int").alias("low_srlv_close"),
        F.bround(F.avg("high_srlv_close_i"), 0).cast("int").alias("high_srlv_close"),
        F.sum("l30_volume_i").alias("l30_volume"),
        F.sum("srlv_volume_i").alias("srlv_volume"),
        F.sum("spk_t_l30").alias("spk_t_l30"),
        F.sum("srlv_l30").alias("srlv_l30"),
    )
    rs = baselines.ratio_sum
    return agg.select(
        "symbol", "trade_date",
        *[F.col(c).cast("bigint").alias(c) for c in ("spk_t_vr", "spk_l_vr", "spk_m_vr", "spk_h_vr")],
        rs(F.col("_v_t")).alias("spk_t_svr"),
        rs(F.col("_v_l")).alias("spk_l_svr"),
        rs(F.col("_v_m")).alias("spk_m_svr"),
        rs(F.col("_v_h")).alias("spk_h_svr"),
        rs(F.col("_v_lh")).alias("vol_spk_l"),
        rs(F.col("_v_hh")).alias("vol_spk_h"),
        F.col("srlv").cast("bigint"), "srlv_time",
        F.col("low_srlv").cast("bigint"), "low_srlv_time",
        F.col("high_srlv").cast("bigint"), "high_srlv_time",
        "low_srlv_close", "high_srlv_close",
        F.col("l30_volume").cast("bigint"), F.col("srlv_volume").cast("bigint"),
        F.col("spk_t_l30").cast("bigint"), F.col("srlv_l30").cast("bigint"),
    )


def cash_summary(bars: DataFrame, span: int = params.DEFAULT_SPAN, symbols: list[str] | None = None,
                 fetch_date=None, insert_date=None, **kw) -> DataFrame:
    """The 24-column daily cash summary, the flagship feature family.

    ``fetch_date`` bounds the history read before the windows; ``insert_date``
    bounds the days returned, after them.
    """
    sig = signal_bars(bars, span, symbols, fetch_date, **kw)
    if insert_date is not None:
        sig = sig.where(F.col("trade_date") >= F.lit(insert_date).cast("date"))
    return rollup(sig).select(*SUMMARY_COLUMNS)


# ---- narrower views of the same plan -------------------------------------------------

def daily_profile(bars: DataFrame) -> DataFrame:
    """Day high, low, positive volume and bar count of the cleaned cash bars."""
    return baselines.cash_daily_profile(clean_cash_bars(bars)).select(
        "symbol", "trade_date", "day_high", "day_low", F.col("day_volume").cast("bigint"),
        F.col("bars").cast("bigint"))


def volume_baseline(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per symbol and day: positive volume, lagged baseline and spike threshold."""
    return daily_context(clean_cash_bars(bars), span).select(
        "symbol", "trade_date", F.col("day_volume").cast("bigint"), "baseline", "smavol")


def volume_spikes(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per kept minute: volume, threshold, ratio and 0/1 spike flags by zone."""
    return signal_bars(bars, span).select(
        "symbol", "ts", "volume", "smavol", "volume_ratio",
        "spk_t_vr", "spk_l_vr", "spk_m_vr", "spk_h_vr")


def daily_spikes(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per kept day: spike counts and summed intensity, by zone and by half."""
    return rollup(signal_bars(bars, span)).select(
        "symbol", "trade_date", "spk_t_vr", "spk_l_vr", "spk_m_vr", "spk_h_vr",
        "spk_t_svr", "spk_l_svr", "spk_m_svr", "spk_h_svr", "vol_spk_l", "vol_spk_h")


def absorption_events(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Absorption minutes: a spike on a narrow bar, with zone, time, close and volume."""
    sig = signal_bars(bars, span).where(F.col("_srlv"))
    zone = (F.when(F.col("_z_l"), F.lit("l")).when(F.col("_z_h"), F.lit("h"))
            .when(F.col("_z_m"), F.lit("m")))
    return sig.select("symbol", "ts", F.col("srlv_time").alias("time"), zone.alias("zone"),
                      "close", "volume", "volume_ratio")


def absorption_summary(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Per kept day: absorption counts, times, mean closes and volume."""
    return rollup(signal_bars(bars, span)).select(
        "symbol", "trade_date", "srlv", "low_srlv", "high_srlv", "srlv_time", "low_srlv_time",
        "high_srlv_time", "low_srlv_close", "high_srlv_close", "srlv_volume")


def closing_activity(bars: DataFrame, span: int = params.DEFAULT_SPAN,
                     closing_hour: int = params.CLOSING_HOUR) -> DataFrame:
    """Per kept day: closing-hour volume, spikes and absorption bars."""
    return rollup(signal_bars(bars, span, closing_hour=closing_hour)).select(
        "symbol", "trade_date", "l30_volume", "spk_t_l30", "srlv_l30")
