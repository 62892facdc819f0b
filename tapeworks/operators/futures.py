"""Futures volume-spike and open-interest features, per minute and per day.

Bars of the three series are cleaned, then consolidated per minute: nearest-series
prices, totals over all series. The daily profile, the lagged baselines and the
roll-up follow the cash plan, with two differences that define the results:
warm-up days are kept (their spikes are 0 while OI events still count), and a
day's volume counts zero-volume minutes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.operators import baselines, signals
from tapeworks.operators.bars import clean_futures_bars, consolidate_futures, raw_restrict
from tapeworks.operators.signals import in_zone

MINUTE_COLUMNS = [
    "symbol", "ts", "open", "high", "low", "close", "t_volume", "t_coi", "t_oi",
    "day_high", "day_low", "day_range", "smavol", "mov_avg_oi_form", "mov_avg_oi_cover",
    "volume_ratio", "t_coi_percent", "ls", "hs", "lh", "hh",
    "f_spk_t_svr", "f_spk_l_svr", "f_spk_m_svr", "f_spk_h_svr", "vol_l_i", "vol_h_i",
    "oi_form_t", "oi_cover_t", "oi_form_l", "oi_form_m", "oi_form_h",
    "oi_cover_l", "oi_cover_m", "oi_cover_h", "l30_volume_i", "l30_oi_form", "l30_oi_cover",
]

SUMMARY_COLUMNS = [
    "symbol", "trade_date",
    "f_spk_t_svr", "f_spk_l_svr", "f_spk_m_svr", "f_spk_h_svr", "f_vol_spk_l", "f_vol_spk_h",
    "t_spk_oi_form", "t_spk_oi_cover", "l_spk_oi_form", "m_spk_oi_form", "h_spk_oi_form",
    "l_spk_oi_cover", "m_spk_oi_cover", "h_spk_oi_cover", "f_l30_volume", "l30_oi_form", "l30_oi_cover",
]

ROLLING_COLUMNS = ["avg_f_spk_t_svr", "sd_f_spk_t_svr", "avg_f_l30_volume", "sd_f_l30_volume"]


def consolidated_minutes(bars: DataFrame, symbols: list[str] | None = None, fetch_date=None) -> DataFrame:
    """Cleaned, consolidated futures minutes (one row per symbol and minute)."""
    return consolidate_futures(clean_futures_bars(raw_restrict(bars, symbols, fetch_date)))


def daily_context(minutes: DataFrame, span: int = params.DEFAULT_SPAN,
                  factor: Decimal = params.VOLUME_FACTOR) -> DataFrame:
    daily = baselines.futures_daily_profile(minutes)
    daily = baselines.with_volume_baseline(daily, span, factor=factor)
    daily = baselines.with_oi_baselines(daily, span)
    return daily.withColumn("day_range", F.col("day_high") - F.col("day_low"))


def signal_minutes(bars: DataFrame, span: int = params.DEFAULT_SPAN, symbols: list[str] | None = None,
                   fetch_date=None, factor: Decimal = params.VOLUME_FACTOR,
                   closing_hour: int = params.CLOSING_HOUR,
                   oi_low: int = params.OI_EVENT_LOW, oi_high: int = params.OI_EVENT_HIGH) -> DataFrame:
    """Consolidated minutes with daily context and every per-minute futures signal."""
    minutes = consolidated_minutes(bars, symbols, fetch_date)
    ctx = daily_context(minutes, span, factor).select(
        "symbol", "trade_date", "day_high", "day_low", "day_range", "smavol",
        "frame_sum", "frame_n", "spike_floor", "mov_avg_oi_form", "mov_avg_oi_cover")
    df = minutes.join(ctx, ["symbol", "trade_date"], "left")
    df = df.withColumns({
        "volume_ratio": signals.volume_ratio("t_volume"),
        "_p": signals.oi_percent(),
        **signals.zone_flags(),
        "_spike": baselines.threshold_exceeded(F.col("t_volume")),
        "_form": signals.oi_build_up(oi_low, oi_high),
        "_cover": signals.oi_unwinding(oi_low, oi_high),
        "_closing": signals.in_closing_hour("ts", closing_hour),
    })
    df = df.withColumns({
        "t_coi_percent": F.col("_p").cast("double"),
        "_z_l": in_zone("l"), "_z_m": in_zone("m"), "_z_h": in_zone("h"),
        "_lh": signals.is_true(F.col("lh")), "_hh": signals.is_true(F.col("hh")),
    })
    spike = F.col("_spike")

    def ratio_if(cond):
        return F.when(cond, F.col("volume_ratio")).otherwise(F.lit(0.0))

    def p_if(cond):
        return F.when(cond, F.col("_p")).otherwise(signals.zero_dec())

    form, cover, closing = F.col("_form"), F.col("_cover"), F.col("_closing")
    df = df.withColumns({
        "f_spk_t_svr": ratio_if(spike),
        "f_spk_l_svr": ratio_if(spike & F.col("_z_l")),
        "f_spk_m_svr": ratio_if(spike & F.col("_z_m")),
        "f_spk_h_svr": ratio_if(spike & F.col("_z_h")),
        "vol_l_i": ratio_if(spike & F.col("_lh")),
        "vol_h_i": ratio_if(spike & F.col("_hh")),
        "_oi_form_t": p_if(form),
        "_oi_cover_t": p_if(cover),
        "_oi_form_l": p_if(form & F.col("_z_l")),
        "_oi_form_m": p_if(form & F.col("_z_m")),
        "_oi_form_h": p_if(form & F.col("_z_h")),
        "_oi_cover_l": p_if(cover & F.col("_z_l")),
        "_oi_cover_m": p_if(cover & F.col("_z_m")),
        "_oi_cover_h": p_if(cover & F.col("_z_h")),
        "l30_volume_i": F.when(closing, F.col("t_volume")).otherwise(F.lit(0)),
        "_l30_oi_form": p_if(closing & form),
        "_l30_oi_cover": p_if(closing & cover),
    })
    exposed = {c[1:]: F.col(c).cast("double") for c in (
        "_oi_form_t", "_oi_cover_t", "_oi_form_l", "_oi_form_m", "_oi_form_h",
        "_oi_cover_l", "_oi_cover_m", "_oi_cover_h", "_l30_oi_form", "_l30_oi_cover")}
    return df.withColumns(exposed)


def futures_features(bars: DataFrame, span: int = params.DEFAULT_SPAN, symbols: list[str] | None = None,
                     fetch_date=None, **kw) -> DataFrame:
    """The 38 per-minute futures signal columns."""
    return signal_minutes(bars, span, symbols, fetch_date, **kw).select(*MINUTE_COLUMNS)


def rollup(sig: DataFrame) -> DataFrame:
    """The 17 daily futures measures; sums to 2 decimals, closing volume whole.

    Ratio sums come from summed volumes (the threshold is constant within a day);
    OI percentages are summed as exact decimals, so results do not depend on order.
    """
    spike = F.col("_spike")

    def vol_sum(cond):
        return F.sum(F.when(cond, F.col("t_volume")).otherwise(F.lit(0)))

    def dsum(c):
        return F.round(F.sum(c), 2).cast("double")

    agg = sig.groupBy("symbol", "trade_date").agg(
        F.max("frame_sum").alias("frame_sum"),
        F.max("frame_n").alias("frame_n"),
        vol_sum(spike).alias("_v_t"),
        vol_sum(spike & F.col("_z_l")).alias("_v_l"),
        vol_sum(spike & F.col("_z_m")).alias("_v_m"),
        vol_sum(spike & F.col("_z_h")).alias("_v_h"),
        vol_sum(spike & F.col("_lh")).alias("_v_lh"),
        vol_sum(spike & F.col("_hh")).alias("_v_hh"),
        dsum("_oi_form_t").alias("t_spk_oi_form"),
        dsum("_oi_cover_t").alias("t_spk_oi_cover"),
        dsum("_oi_form_l").alias("l_spk_oi_form"),
        dsum("_oi_form_m").alias("m_spk_oi_form"),
        dsum("_oi_form_h").alias("h_spk_oi_form"),
        dsum("_oi_cover_l").alias("l_spk_oi_cover"),
        dsum("_oi_cover_m").alias("m_spk_oi_cover"),
        dsum("_oi_cover_h").alias("h_spk_oi_cover"),
        F.sum("l30_volume_i").cast("bigint").alias("f_l30_volume"),
        dsum("_l30_oi_form").alias("l30_oi_form"),
        dsum("_l30_oi_cover").alias("l30_oi_cover"),
    )

    def rs(c):
        return F.coalesce(baselines.ratio_sum(F.col(c)), F.lit(0.0))

    return agg.withColumns({
        "f_spk_t_svr": rs("_v_t"), "f_spk_l_svr": rs("_v_l"), "f_spk_m_svr": rs("_v_m"),
        "f_spk_h_svr": rs("_v_h"), "f_vol_spk_l": rs("_v_lh"), "f_vol_spk_h": rs("_v_hh"),
    }).select(*SUMMARY_COLUMNS)


def futures_summary(bars: DataFrame, span: int = params.DEFAULT_SPAN, symbols: list[str] | None = None,
                    fetch_date=None, insert_date=None, **kw) -> DataFrame:
    """Nineteen daily futures measures, with history and output date bounds."""
    sig = signal_minutes(bars, span, symbols, fetch_date, **kw)
    if insert_date is not None:
        sig = sig.where(F.col("trade_date") >= F.lit(insert_date).cast("date"))
    return rollup(sig)


def rolling_columns(sd_rolling: int = params.DEFAULT_SD_ROLLING) -> dict[str, F.Column]:
    """Rolling mean and sample deviation of daily spike intensity and closing volume
    over the row and ``sd_rolling`` preceding rows of the symbol."""
    w = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-sd_rolling, 0)
    vol = F.col("f_l30_volume").cast("double")
    return {
        "avg_f_spk_t_svr": F.avg("f_spk_t_svr").over(w),
        "sd_f_spk_t_svr": F.stddev_samp("f_spk_t_svr").over(w),
        "avg_f_l30_volume": F.avg(vol).over(w),
        "sd_f_l30_volume": F.stddev_samp(vol).over(w),
    }


def rolling_summary(features: DataFrame, sd_rolling: int = params.DEFAULT_SD_ROLLING,
                    symbols: list[str] | None = None, fetch_date=None, insert_date=None) -> DataFrame:
    """Rolling mean and sample deviation of daily spike intensity and closing volume.

    Reads the wide daily feature table; the frame is the row and ``sd_rolling``
    preceding rows of the symbol, and rows holding only cash measures take frame
    slots as NULLs. ``insert_date`` filters after the window, so stored history is
    never overwritten with short-frame values.
    """
    df = features.select("symbol", "trade_date", "f_spk_t_svr", "f_l30_volume")
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    if fetch_date is not None:
        df = df.where(F.col("trade_date") >= F.lit(fetch_date).cast("date"))
    cols = rolling_columns(sd_rolling)
    out = df.select("symbol", "trade_date", *[c.alias(n) for n, c in cols.items()])
    if insert_date is not None:
        out = out.where(F.col("trade_date") >= F.lit(insert_date).cast("date"))
    return out


def with_rolling(table: DataFrame, sd_rolling: int = params.DEFAULT_SD_ROLLING) -> DataFrame:
    """The feature table with the rolling family's columns computed over its own rows.

    Equal to upserting :func:`rolling_summary` of the whole table into it, without
    planning the table a second time.
    """
    return table.withColumns(rolling_columns(sd_rolling))


# ---- narrower views of the same plan -------------------------------------------------

def consolidated(bars: DataFrame) -> DataFrame:
    return consolidated_minutes(bars).select(
        "symbol", "ts", "open", "high", "low", "close", F.col("t_volume").cast("bigint"),
        F.col("t_coi").cast("bigint"), F.col("t_oi").cast("bigint"), F.col("series").cast("bigint"))


def daily_profile(bars: DataFrame) -> DataFrame:
    return baselines.futures_daily_profile(consolidated_minutes(bars)).select(
        "symbol", "trade_date", F.col("day_volume").cast("bigint"), "day_high", "day_low",
        "avg_oi_form", "avg_oi_cover")


def volume_baseline(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    return daily_context(consolidated_minutes(bars), span).select(
        "symbol", "trade_date", F.col("day_volume").cast("bigint"), "smavol",
        "mov_avg_oi_form", "mov_avg_oi_cover")


def oi_events(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Minutes of build-up or unwinding, with the OI percent and price zone."""
    sig = signal_minutes(bars, span).where(F.col("_form") | F.col("_cover"))
    zone = (F.when(F.col("_z_l"), F.lit("l")).when(F.col("_z_h"), F.lit("h"))
            .when(F.col("_z_m"), F.lit("m")))
    event = F.when(F.col("_form"), F.lit("form")).otherwise(F.lit("cover"))
    return sig.select("symbol", "ts", "t_coi_percent", event.alias("event"), zone.alias("zone"))


def daily_oi_summary(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    return rollup(signal_minutes(bars, span)).select(
        "symbol", "trade_date", "t_spk_oi_form", "l_spk_oi_form", "m_spk_oi_form", "h_spk_oi_form",
        "t_spk_oi_cover", "l_spk_oi_cover", "m_spk_oi_cover", "h_spk_oi_cover",
        "l30_oi_form", "l30_oi_cover")


def daily_spikes(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    return rollup(signal_minutes(bars, span)).select(
        "symbol", "trade_date", "f_spk_t_svr", "f_spk_l_svr", "f_spk_m_svr", "f_spk_h_svr",
        "f_vol_spk_l", "f_vol_spk_h", "f_l30_volume")
