"""Price series for charts and backtests: candles, continuous futures, and what followed a signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.functions.columns import first_per_key, positive_finite, second_of_day, trimmed
from tapeworks.operators import cash
from tapeworks.operators.bars import clean_bars
from tapeworks.operators.eod import futures_rows


def candles(bars: DataFrame, market: str, minutes: int) -> DataFrame:
    """Valid bars in candles of so many minutes, counted from the session's start each day.

    The candles of a day are made where its cleaned bars are; no second shuffle is needed.
    """
    if minutes < 1:
        raise ValueError("a candle has at least one minute")
    series = "fut_series" if market == "futures" else F.lit(None).cast("string").alias("fut_series")
    since = second_of_day("ts") - params.SESSION_OPEN
    clean = clean_bars(bars, market).withColumn("_second", params.SESSION_OPEN + since - since % (minutes * 60))
    keys = ["symbol", "trade_date", *(["fut_series"] if market == "futures" else []), "_second"]
    volume = F.sum("volume")
    found = clean.groupBy(*keys).agg(
        F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
        F.try_divide(F.sum(F.col("vwap") * F.col("volume")), volume).alias("vwap"), volume.alias("volume"),
        (F.max_by("oi", "ts") if market == "futures" else F.lit(None).cast("bigint")).alias("oi"), F.count("*").alias("bars"))
    start = F.timestamp_add("SECOND", F.col("_second"), F.col("trade_date").cast("timestamp_ntz"))
    return found.select(F.lit(market).alias("market"), "symbol", series, start.alias("start"), "open", "high", "low", "close", "vwap", "volume", "oi", "bars")


def continuous_futures(futures_eod: DataFrame) -> DataFrame:
    """Each symbol's nearest contract by day, with prices that don't jump where contracts change.

    At a change, all earlier prices are scaled by what the new contract cost against the old one
    on the last day of the old one; unscaled, if the new one had no price then.
    """
    rows = futures_eod.where(futures_rows(futures_eod) & positive_finite(F.col("close")) & (F.col("expiry_dt") >= F.col("trade_date")))
    rows = first_per_key(rows.withColumn("symbol", trimmed("symbol")), ["symbol", "trade_date", "expiry_dt"], [F.col(c) for c in ("report_file", "line_no", "close")])
    contract = F.struct("expiry_dt", "close", "open_int")
    fronts = rows.groupBy("symbol", "trade_date").agg(
        F.min_by(contract, "expiry_dt").alias("front"), F.map_from_entries(F.collect_list(F.struct("expiry_dt", "close"))).alias("closes"))
    days = Window.partitionBy("symbol").orderBy("trade_date")
    before = F.lag(F.struct("front", "closes")).over(days)
    fronts = fronts.select("symbol", "trade_date", "front.*", before.alias("before"))
    rolled = F.coalesce(F.col("before.front.expiry_dt") != F.col("expiry_dt"), F.lit(False))
    factor = F.when(rolled, F.coalesce(F.element_at("before.closes", F.col("expiry_dt")) / F.col("before.front.close"), F.lit(1.0))).otherwise(1.0)
    later = Window.partitionBy("symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    return fronts.withColumns({"rolled": rolled, "_factor": factor}).select(
        "symbol", "trade_date", "expiry_dt", "close", "open_int", "rolled",
        (F.col("close") * F.coalesce(F.product("_factor").over(later), F.lit(1.0))).alias("adj_close"))


def absorption_outcomes(bars: DataFrame, span: int = params.DEFAULT_SPAN, days_after: tuple[int, ...] = (0, 1, 5, 20)) -> DataFrame:
    """How prices moved after absorption minutes, by zone: to the day's close, and to later ones.

    Events are joined to one row by symbol and day, which knows the closes that follow.
    """
    days = Window.partitionBy("symbol").orderBy("trade_date")
    closes = clean_bars(bars, "cash").groupBy("symbol", "trade_date").agg(F.max_by("close", "ts").alias("last"))
    after = F.array(*[F.struct(F.lit(d).alias("days_after"), F.lead("last", d).over(days).alias("later")) for d in days_after])
    events = cash.absorption_events(bars, span).select("symbol", F.to_date("ts").alias("trade_date"), "zone", "close")
    moved = events.join(closes.select("symbol", "trade_date", after.alias("after")), ["symbol", "trade_date"]).select("zone", "close", F.inline("after")).where("later is not null")
    change = F.col("later") / F.col("close") - 1
    return moved.groupBy("zone", "days_after").agg(F.count("*").alias("events"), F.avg(change).alias("mean_return"), F.count_if(change > 0).alias("rises"))
