"""Bar hygiene: session filter, validity rules, one row per key, futures consolidation.

Every bar pipeline starts here. Cleaned bars come back hash-partitioned by
``(symbol, trade_date)``: a group holds at most one session of minutes (times the
few repeated deliveries), however hot the symbol, and every later step of a feature
job (daily profile, join with the daily context, daily roll-up) groups by a
superset of those columns, so the one shuffle is reused all the way down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.functions.columns import (
    first_per_key,
    non_negative,
    non_negative_number,
    positive_finite,
    second_of_day,
)

BAR_VALUES = ["open", "high", "low", "close", "vwap", "volume", "cum_vol"]
FUTURES_VALUES = BAR_VALUES + ["coi", "oi"]


def in_session(ts: str | Column, market: str,
               open_s: int = params.SESSION_OPEN, last_s: int = params.SESSION_LAST) -> Column:
    """Session membership of a bar time.

    Cash keeps 09:15:00 to 15:29:00 inclusive; futures drop the 09:15 opening bar
    (09:15:00 < time <= 15:29:00).
    """
    s = second_of_day(ts)
    if market == "cash":
        return (s >= open_s) & (s <= last_s)
    return (s > open_s) & (s <= last_s)


def bar_rules(market: str) -> list[tuple[str, Column]]:
    """The named rules a stored bar must pass, in reporting order.

    Prices must be present, not NaN and positive; vwap, volume and cumulative
    volume present and not negative; futures also open interest. There is no
    high >= low rule, and a NULL change in open interest is no failure.
    """
    rules = [("session", in_session("ts", market))]
    rules += [(c, positive_finite(F.col(c))) for c in ("open", "high", "low", "close")]
    rules += [("vwap", non_negative_number(F.col("vwap")))]
    rules += [(c, non_negative(F.col(c))) for c in ("volume", "cum_vol")]
    if market == "futures":
        rules += [("oi", non_negative(F.col("oi")))]
    return rules


def is_valid(market: str) -> Column:
    cond = F.lit(True)
    for _, rule in bar_rules(market):
        cond = cond & rule
    return cond


def failed_rules(market: str) -> Column:
    """Array of the names of every rule the row breaks, in rule order."""
    flags = [F.when(~rule, F.lit(name)) for name, rule in bar_rules(market)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def arrival_order() -> list[Column]:
    """First delivery wins: earliest received, ties to the least volume, then close."""
    return [F.col("received_at").asc_nulls_last(), F.col("volume").asc_nulls_last(),
            F.col("close").asc_nulls_last()]


TIE_BREAK = ["open", "high", "low", "vwap", "cum_vol", "coi", "oi"]


def delivery_order(columns: list[str]) -> list[Column]:
    """A total order on deliveries of one key: the arrival order, then the remaining
    values in turn, so that the first delivery is well defined even for exact ties."""
    return arrival_order() + [F.col(c).asc_nulls_last() for c in TIE_BREAK if c in columns]


def with_trade_date(bars: DataFrame) -> DataFrame:
    return bars.withColumn("trade_date", F.to_date("ts"))


def clean_bars(bars: DataFrame, market: str) -> DataFrame:
    """Session-filtered, validated bars with one row per key and a ``trade_date``.

    The key is ``(symbol, ts)`` for cash and ``(symbol, ts, fut_series)`` for
    futures; among repeated deliveries the earliest received row wins. Futures get
    a NULL ``coi`` read as 0.
    """
    # The explicit not-null test matches the one a later join on trade_date infers,
    # so both sides of that self-join plan the same exchange and Spark reuses it.
    df = with_trade_date(bars.where(is_valid(market) & F.col("symbol").isNotNull()))
    df = df.where(F.col("trade_date").isNotNull())
    if market == "futures":
        df = df.withColumn("coi", F.coalesce(F.col("coi"), F.lit(0).cast("bigint")))
    df = df.repartition("symbol", "trade_date")
    keys = ["symbol", "trade_date", "ts"] + (["fut_series"] if market == "futures" else [])
    # The total order also makes every branch of a feature job (per minute and per
    # day) keep the same columns below this exchange, so the shuffle of the cleaned
    # bars is planned once and reused.
    order = delivery_order(df.columns)
    return first_per_key(df, keys, order)


def clean_cash_bars(bars: DataFrame) -> DataFrame:
    return clean_bars(bars, "cash")


def clean_futures_bars(bars: DataFrame) -> DataFrame:
    return clean_bars(bars, "futures")


def restrict(df: DataFrame, symbols: list[str] | None = None, fetch_date=None,
             date_col: str = "trade_date") -> DataFrame:
    """Symbol filter (None means all) and an inclusive lower date bound on history."""
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    if fetch_date is not None:
        df = df.where(F.col(date_col) >= F.lit(fetch_date).cast("date"))
    return df


def raw_restrict(bars: DataFrame, symbols: list[str] | None = None, fetch_date=None) -> DataFrame:
    """The same bounds on raw bars, written on ``ts`` so they reach the Parquet scan."""
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    if fetch_date is not None:
        bars = bars.where(F.col("ts") >= F.lit(fetch_date).cast("date").cast("timestamp_ntz"))
    return bars


def consolidate_futures(clean: DataFrame) -> DataFrame:
    """One row per futures symbol and minute.

    Prices come from the nearest series (NULL when the minute has no F1 bar);
    volume, change in open interest and open interest are summed over every series
    present. Grouping on ``(symbol, trade_date, ts)`` reuses the cleaned bars'
    partitioning, so no shuffle is added.
    """
    f1 = F.col("fut_series") == params.FUTURES_SERIES[0]
    return clean.groupBy("symbol", "trade_date", "ts").agg(
        F.max(F.when(f1, F.col("open"))).alias("open"),
        F.max(F.when(f1, F.col("high"))).alias("high"),
        F.max(F.when(f1, F.col("low"))).alias("low"),
        F.max(F.when(f1, F.col("close"))).alias("close"),
        F.sum("volume").alias("t_volume"),
        F.sum("coi").alias("t_coi"),
        F.sum("oi").alias("t_oi"),
        F.count(F.lit(1)).alias("series"),
    )


def quarantine(bars: DataFrame, market: str) -> DataFrame:
    """Every raw row the bar table would reject, with the rules it breaks."""
    fut = F.col("fut_series") if market == "futures" else F.lit(None).cast("string")
    return (
        bars.select(
            F.lit(market).alias("market"), "symbol", "ts", fut.alias("fut_series"), "received_at",
            failed_rules(market).alias("failed"),
        ).where(F.size("failed") > 0)
    )


def load_audit(bars: DataFrame, market: str) -> DataFrame:
    """Rows read, rows valid, distinct valid keys and keys held by several valid rows."""
    keys = ["symbol", "ts"] + (["fut_series"] if market == "futures" else [])
    flagged = bars.select(*keys, is_valid(market).alias("_ok"))
    per_key = (
        flagged.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_ok").alias("_v"))
    )
    return per_key.agg(
        F.sum("_n").alias("rows_read"),
        F.sum("_v").alias("rows_valid"),
        F.count_if(F.col("_v") > 0).alias("distinct_keys"),
        F.count_if(F.col("_v") > 1).alias("keys_repeated"),
    ).select(
        F.lit(market).alias("market"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("rows_valid", F.lit(0)).cast("bigint").alias("rows_valid"),
        F.col("distinct_keys").cast("bigint"),
        F.col("keys_repeated").cast("bigint"),
    )


def restatements(bars: DataFrame, market: str) -> DataFrame:
    """Keys delivered more than once with differing values.

    ``versions`` counts distinct value tuples, NULL equal to NULL and NaN to NaN
    (Spark's grouping already treats them so); ``received_at`` is ignored. The first
    and last volumes come from the earliest and latest delivery.
    """
    keys = ["symbol", "ts"] + (["fut_series"] if market == "futures" else [])
    values = FUTURES_VALUES if market == "futures" else BAR_VALUES
    # One shuffle on the key serves both groupings below.
    per_version = bars.repartition(*keys).groupBy(*keys, *values).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(F.col("received_at"), F.col("volume"))).alias("_first"),
        F.max(F.struct(F.col("received_at"), F.col("volume"))).alias("_last"),
    )
    per_key = per_version.groupBy(*keys).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    ).where(F.col("versions") >= 2)
    fut = F.col("fut_series") if market == "futures" else F.lit(None).cast("string")
    return per_key.select(
        F.lit(market).alias("market"), "symbol", "ts", fut.alias("fut_series"),
        F.col("rows").cast("bigint"), F.col("versions").cast("bigint"),
        F.col("_first.volume").alias("first_volume"), F.col("_last.volume").alias("last_volume"),
    )
