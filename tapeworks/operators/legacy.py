"""Older bar-level feature variants, kept so historic results can be reproduced.

The bar-level baselines average a bar with up to ``span`` preceding bars of the same
symbol, across day boundaries. A window over a symbol's whole history would put the
hottest symbol's every bar into one task, so windows end at the day, and each day gets
running sums over the bars just before it, however many days these come from. That is
one small row by symbol and day; the bars are never joined to each other.

All trailing means and their 4-decimal rounding are done in integer arithmetic, so
ties round exactly (half up).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.functions.columns import fraction
from tapeworks.operators import signals
from tapeworks.operators.bars import clean_cash_bars

RATIO_SCALE = 10_000  # ratios carry 4 decimals


def trailing_sums(df: DataFrame, values: dict[str, Column], span: int) -> DataFrame:
    """Adds ``win_<name>``: the sum over each bar and the ``span`` bars of its symbol before it."""
    day = ["symbol", "trade_date"]
    names = {n: f"_v_{n}" for n in values}
    within = Window.partitionBy(*day).orderBy("ts")
    df = df.withColumns({names[n]: c for n, c in values.items()}).withColumns({
        "_at": F.row_number().over(within), "_bars": F.count("*").over(Window.partitionBy(*day)),
        **{f"_in_{n}": F.sum(c).over(within.rowsBetween(-span, 0)) for n, c in names.items()}})
    # each day's last bars, newest first
    tails = df.where(F.col("_bars") - F.col("_at") < span).groupBy(*day).agg(
        F.max("_bars").alias("_bars"), F.reverse(F.array_sort(F.collect_list(F.struct("ts", *names.values())))).alias("tail"))
    days = Window.partitionBy("symbol").orderBy("trade_date")
    # counted in bars, the days that reach into the last span of them; mostly that is one
    near = Window.partitionBy("symbol").orderBy("_end").rangeBetween(-(span - 1), 0)
    tails = tails.withColumn("_end", F.sum("_bars").over(days))
    tails = tails.withColumn("held", F.slice(F.flatten(F.reverse(F.collect_list("tail").over(near))), 1, span))

    def running(name: str) -> Column:
        """Sums over the newest 0, 1, 2, … of the bars held."""
        start = F.array(F.lit(0).cast("bigint"))
        return F.aggregate("held", start, lambda sums, bar: F.concat(sums, F.array(F.element_at(sums, -1) + bar[name].cast("bigint"))))

    before = tails.select(*day, *[F.lag(running(c)).over(days).alias(f"_before_{n}") for n, c in names.items()])
    df = df.join(before, day)
    some = F.col(f"_before_{next(iter(names))}")
    short = F.greatest(F.least(F.lit(span + 1) - F.col("_at"), F.size(some) - 1), F.lit(0))  # how many bars before today count
    return df.withColumns({f"win_{n}": F.col(f"_in_{n}") + F.when(some.isNull(), 0).otherwise(F.get(f"_before_{n}", short)) for n in names}).drop(
        "_at", "_bars", *names.values(), *[f"{p}_{n}" for n in names for p in ("_in", "_before")])


def half_up_div(num: Column, den: Column) -> Column:
    """``round(num / den)`` half up for ``num >= 0, den > 0``, in integer arithmetic."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    top, bottom = n * 2 + d, d * 2
    # Exact floor division: subtract the remainder first, so the quotient is whole.
    return ((top - top % bottom) / bottom).cast("bigint")


def bar_volume_sma(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Cleaned cash bars with ``smavolume`` (mean volume of the bar and up to ``span``
    preceding bars of the symbol) and ``volume_ratio`` = volume / smavolume to 4
    decimals, NULL when smavolume is 0. Keeps the scaled ratio ``_r4`` (ratio times
    10,000) for the smoothed ratios built on it."""
    df = trailing_sums(clean_cash_bars(bars), {"vol": F.col("volume"), "n": F.lit(1)}, span)
    n = F.col("win_n")
    df = df.withColumns({
        "_n": n,
        "smavolume": F.col("win_vol").cast("double") / n,
        "_r4": F.when(F.col("win_vol") > 0,
                      half_up_div(F.col("volume").cast("decimal(38,0)") * n * RATIO_SCALE, F.col("win_vol"))),
    })
    return df.withColumn("volume_ratio", (F.col("_r4").cast("decimal(20,0)") / RATIO_SCALE).cast("double"))


def smoothed_ratio(df: DataFrame, span: int = params.DEFAULT_SPAN, k: Decimal = Decimal(1),
                   name: str = "smavol_ratio") -> DataFrame:
    """``round(k * mean of non-NULL volume_ratio over the bar and up to span preceding
    bars, 4)`` as ``name`` (scaled value in ``_<name>4``)."""
    df = trailing_sums(df, {"r": F.coalesce("_r4", F.lit(0)), "rn": F.col("_r4").isNotNull().cast("int")}, span)
    kn, kd = fraction(k)
    scaled = F.when(F.col("win_rn") > 0,
                    half_up_div(F.col("win_r") * kn, F.col("win_rn") * kd))
    return (df.withColumn(f"_{name}4", scaled)
            .withColumn(name, (F.col(f"_{name}4").cast("decimal(20,0)") / RATIO_SCALE).cast("double")))


def adaptive_spikes(bars: DataFrame, span: int = params.DEFAULT_SPAN,
                    k: Decimal = params.ADAPTIVE_K) -> DataFrame:
    """Bars whose ratio exceeds ``k`` times the mean of their recent ratios."""
    df = smoothed_ratio(bar_volume_sma(bars, span), span, k, "emavol_ratio")
    return df.withColumn("spike", F.coalesce(F.col("_r4") > F.col("_emavol_ratio4"), F.lit(False)))


def with_day_extremes(df: DataFrame) -> DataFrame:
    """Each bar carries its own symbol's day high, low and range (window per symbol-day)."""
    w = Window.partitionBy("symbol", "trade_date")
    return df.withColumns({"day_high": F.max("high").over(w), "day_low": F.min("low").over(w)}) \
        .withColumn("day_range", F.col("day_high") - F.col("day_low"))


def range_midpoint_pct() -> Column:
    """``round((high - low) / ((high + low) / 2) * 100, 2)``."""
    return F.round(F.try_divide(F.col("high") - F.col("low"), (F.col("high") + F.col("low")) / 2) * 100, 2)


def midpoint_absorption(bars: DataFrame, range_thrs: float, span: int = params.DEFAULT_SPAN,
                        k: Decimal = params.ADAPTIVE_K) -> DataFrame:
    """Adaptive spikes on bars whose range is below ``range_thrs`` percent of their
    midpoint; ``mid_zone`` marks closes within the day's middle 30-70%."""
    df = with_day_extremes(adaptive_spikes(bars, span, k))
    lo = F.col("day_range") * params.ZONE_LOW_CUT + F.col("day_low")
    hi = F.col("day_range") * params.ZONE_HIGH_CUT + F.col("day_low")
    return df.withColumns({
        "range_m": range_midpoint_pct(),
        "mid_zone": F.coalesce((F.col("close") >= lo) & (F.col("close") <= hi), F.lit(False)),
    }).withColumn("absorption", F.coalesce(F.col("spike") & (F.col("range_m") < F.lit(range_thrs)),
                                           F.lit(False)))


BAR_SMA_COLUMNS = ["symbol", "ts", "date", "open", "high", "low", "close", "volume", "smavolume",
                   "volume_ratio", "smavol_ratio", "ls", "hs", "lh", "hh"]


def bar_sma_features(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Bar-level moving-average volume, ratio, smoothed ratio and zones."""
    df = with_day_extremes(smoothed_ratio(bar_volume_sma(bars, span), span))
    return df.withColumns({"date": F.col("trade_date"), **signals.zone_flags()}).select(*BAR_SMA_COLUMNS)


ADAPTIVE_COLUMNS = [
    "symbol", "ts", "date", "open", "high", "low", "close", "volume", "smavolume", "volume_ratio",
    "emavol_ratio", "day_high", "day_low", "range", "ls", "hs", "lh", "hh",
    "spk_t_vr", "spk_l_vr", "spk_m_vr", "spk_h_vr", "spk_t_svr", "spk_l_svr", "spk_m_svr", "spk_h_svr",
    "range_m", "sr_lv", "srlv_time", "low_sr_lv", "low_sr_lv_time", "low_sr_lv_close",
    "high_sr_lv", "high_sr_lv_time", "high_sr_lv_close", "med_sr_lv", "med_sr_lv_close",
    "spk_t_l30", "sr_lv_l30", "srlv_volume_i", "l30_volume_i",
]


def adaptive_features(bars: DataFrame, range_thrs: float, span: int = params.DEFAULT_SPAN,
                      k: Decimal = params.ADAPTIVE_K) -> DataFrame:
    """The 41 per-minute legacy columns: bar-level baselines, adaptive spikes, midpoint
    absorption by zone and closing activity. Intensities are rounded per bar to 2
    decimals; absent times are '' and absent closes 0.0."""
    df = midpoint_absorption(bars, range_thrs, span, k)
    df = df.withColumns({"date": F.col("trade_date"), "range": F.col("day_range"), **signals.zone_flags()})
    spike = F.col("spike")
    z_l, z_m, z_h = signals.in_zone("l"), signals.in_zone("m"), signals.in_zone("h")
    sr = F.col("absorption")
    closing = signals.in_closing_hour()
    r2 = F.round(F.col("volume_ratio"), 2)

    def intensity(c):
        return F.when(c, r2).otherwise(F.lit(0.0))

    def when_text(c):
        return F.when(c, signals.hhmm()).otherwise(F.lit(""))

    def when_close(c):
        return F.when(c, F.col("close")).otherwise(F.lit(0.0))

    return df.withColumns({
        "spk_t_vr": signals.flag(spike), "spk_l_vr": signals.flag(spike & z_l),
        "spk_m_vr": signals.flag(spike & z_m), "spk_h_vr": signals.flag(spike & z_h),
        "spk_t_svr": intensity(spike), "spk_l_svr": intensity(spike & z_l),
        "spk_m_svr": intensity(spike & z_m), "spk_h_svr": intensity(spike & z_h),
        "sr_lv": signals.flag(sr), "srlv_time": when_text(sr),
        "low_sr_lv": signals.flag(sr & z_l), "low_sr_lv_time": when_text(sr & z_l),
        "low_sr_lv_close": when_close(sr & z_l),
        "high_sr_lv": signals.flag(sr & z_h), "high_sr_lv_time": when_text(sr & z_h),
        "high_sr_lv_close": when_close(sr & z_h),
        "med_sr_lv": signals.flag(sr & z_m), "med_sr_lv_close": when_close(sr & z_m),
        "spk_t_l30": signals.flag(closing & spike), "sr_lv_l30": signals.flag(closing & sr),
        "srlv_volume_i": F.when(sr, F.col("volume")).otherwise(F.lit(0)),
        "l30_volume_i": F.when(closing, F.col("volume")).otherwise(F.lit(0)),
    }).select(*ADAPTIVE_COLUMNS)


LEGACY_SUMMARY_COLUMNS = [
    "symbol", "trade_date", "variant", "spk_t_vr", "spk_l_vr", "spk_m_vr", "spk_h_vr",
    "spk_t_svr", "spk_l_svr", "spk_m_svr", "spk_h_svr", "vol_spk_l", "vol_spk_h",
    "srlv", "low_srlv", "high_srlv", "low_srlv_close", "high_srlv_close",
    "l30_volume", "srlv_volume", "spk_t_l30", "srlv_l30",
]


def legacy_daily_summary(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Nineteen integer daily cash measures in two historic variants.

    Both read per-minute features that keep warm-up days. ``v3`` follows the current
    summary rounded to whole numbers; ``v2`` averages absorption closes over all the
    day's bars (others counting 0) and counts only closing-hour absorption volume.
    Ratio sums round half up; mean closes half to even.
    """
    from tapeworks.operators import baselines, cash

    sig = cash.signal_bars(bars, span, keep_warmup=True)
    spike = F.col("_spike")

    def vsum(c):
        return F.sum(F.when(c, F.col("volume")).otherwise(F.lit(0)))

    def isum(c):
        return F.sum(c).cast("bigint")

    agg = sig.groupBy("symbol", "trade_date").agg(
        F.max("frame_sum").alias("frame_sum"), F.max("frame_n").alias("frame_n"),
        isum("spk_t_vr").alias("spk_t_vr"), isum("spk_l_vr").alias("spk_l_vr"),
        isum("spk_m_vr").alias("spk_m_vr"), isum("spk_h_vr").alias("spk_h_vr"),
        vsum(spike).alias("_v_t"), vsum(spike & F.col("_z_l")).alias("_v_l"),
        vsum(spike & F.col("_z_m")).alias("_v_m"), vsum(spike & F.col("_z_h")).alias("_v_h"),
        vsum(spike & F.col("_lh")).alias("_v_lh"), vsum(spike & F.col("_hh")).alias("_v_hh"),
        isum("srlv_i").alias("srlv"), isum("low_srlv_i").alias("low_srlv"),
        isum("high_srlv_i").alias("high_srlv"),
        F.avg("low_srlv_close_i").alias("_lc3"), F.avg("high_srlv_close_i").alias("_hc3"),
        F.avg(F.coalesce("low_srlv_close_i", F.lit(0.0))).alias("_lc2"),
        F.avg(F.coalesce("high_srlv_close_i", F.lit(0.0))).alias("_hc2"),
        isum("l30_volume_i").alias("l30_volume"),
        isum("srlv_volume_i").alias("_srv3"),
        F.sum(F.when(F.col("_closing") & F.col("_srlv"), F.col("volume")).otherwise(F.lit(0)))
        .cast("bigint").alias("_srv2"),
        isum("spk_t_l30").alias("spk_t_l30"), isum("srlv_l30").alias("srlv_l30"),
    )

    def whole(c):
        return F.coalesce(F.round(baselines.ratio_sum(F.col(c), scale=6), 0), F.lit(0.0)).cast("bigint")

    common = {f"{m}": whole(f"_v_{z}") for m, z in (
        ("spk_t_svr", "t"), ("spk_l_svr", "l"), ("spk_m_svr", "m"), ("spk_h_svr", "h"),
        ("vol_spk_l", "lh"), ("vol_spk_h", "hh"))}
    v3 = agg.withColumns({
        **common, "variant": F.lit("v3"),
        "low_srlv_close": F.bround("_lc3", 0).cast("int"), "high_srlv_close": F.bround("_hc3", 0).cast("int"),
        "srlv_volume": F.col("_srv3"),
    }).select(*LEGACY_SUMMARY_COLUMNS)
    v2 = agg.withColumns({
        **common, "variant": F.lit("v2"),
        "low_srlv_close": F.bround("_lc2", 0).cast("int"), "high_srlv_close": F.bround("_hc2", 0).cast("int"),
        "srlv_volume": F.col("_srv2"),
    }).select(*LEGACY_SUMMARY_COLUMNS)
    return v2.unionByName(v3)
