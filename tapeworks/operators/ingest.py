"""Broker payloads to typed bars, and the keyed bar rows a load inserts.

Payload records arrive with every value as text. Parsing stays in JVM-side column
expressions: a strict pattern check, then a cast, so a malformed value becomes NULL
and fails its validity rule instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.columns import first_per_key, non_negative, non_negative_number, positive_finite
from tapeworks.operators.bars import delivery_order, in_session

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Payload bar time, day first: dd-MM-yyyy HH:mm:ss.
PAYLOAD_TIME = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"

CASH_EXCHANGE = "NSE"
FUTURES_EXCHANGE = "NFO"

# Payload text field -> (bar column, type).
PAYLOAD_FIELDS = [
    ("into", "open", "double"),
    ("inth", "high", "double"),
    ("intl", "low", "double"),
    ("intc", "close", "double"),
    ("intvwap", "vwap", "double"),
    ("intv", "volume", "bigint"),
    ("v", "cum_vol", "bigint"),
    ("intoi", "coi", "bigint"),
    ("oi", "oi", "bigint"),
]

BAR_COLUMNS = ["open", "high", "low", "close", "vwap", "volume", "cum_vol"]


def number(text: str, dtype: str) -> Column:
    """A text field as a number; NULL unless it is a plain decimal number.

    Integral columns go through a wide decimal so that ``"12.0"`` reads as 12 and a
    value beyond 64 bits reads NULL rather than failing the job.
    """
    col = F.col(text)
    ok = col.rlike(PLAIN_NUMBER)
    if dtype == "double":
        return F.when(ok, col.try_cast("double"))
    return F.when(ok, col.try_cast("decimal(38,6)").try_cast("bigint"))


def payload_time(text: str = "time") -> Column:
    """``dd-MM-yyyy HH:mm:ss`` read strictly as a wall-clock timestamp; NULL otherwise."""
    part = [F.regexp_extract(F.col(text), PAYLOAD_TIME, i).try_cast("int") for i in range(1, 7)]
    stamp = F.try_make_timestamp_ntz(part[2], part[1], part[0], part[3], part[4], part[5])
    return F.when(F.col(text).rlike(PAYLOAD_TIME), stamp)


def typed_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload record with typed values (``stat`` and ``ssboe`` dropped).

    A NULL change in open interest reads 0, as in the futures bar table. The name of the file
    that a record landed in stays, if there is one.
    """
    cols = [F.col(c) for c in ("file_name",) if c in payloads.columns]
    cols += [F.col("exchange"), F.col("token").try_cast("bigint").alias("token"), payload_time().alias("ts")]
    for text, name, dtype in PAYLOAD_FIELDS:
        c = number(text, dtype)
        if name == "coi":
            c = F.coalesce(c, F.lit(0).cast("bigint"))
        cols.append(c.alias(name))
    cols.append(F.col("received_at"))
    return payloads.select(*cols)


def payload_rules() -> list[tuple[str, Column]]:
    """Named rules of a payload bar, in reporting order.

    The time must parse and lie in its market's session (cash from 09:15:00,
    futures after it, both to 15:29:00); prices present and positive; vwap and
    volumes present and not negative; futures also open interest.
    """
    cash = F.col("exchange") == CASH_EXCHANGE
    fut = F.col("exchange") == FUTURES_EXCHANGE
    session = F.when(cash, in_session("ts", "cash")).when(fut, in_session("ts", "futures")).otherwise(False)
    rules = [("time", F.col("ts").isNotNull()), ("session", session)]
    rules += [(c, positive_finite(F.col(c))) for c in ("open", "high", "low", "close")]
    rules += [("vwap", non_negative_number(F.col("vwap")))]
    rules += [(c, non_negative(F.col(c))) for c in ("volume", "cum_vol")]
    rules += [("oi", ~fut | non_negative(F.col("oi")))]
    return [(name, F.coalesce(rule, F.lit(False))) for name, rule in rules]


def with_failed_rules(typed: DataFrame) -> DataFrame:
    """Adds ``failed``: the names of every rule a typed payload row breaks."""
    flags = [F.when(~rule, F.lit(name)) for name, rule in payload_rules()]
    return typed.withColumn("failed", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def normalize_payloads(payloads: DataFrame) -> DataFrame:
    """Typed, session-filtered, validated payload bars; repeated records stay repeated."""
    return with_failed_rules(typed_payloads(payloads)).where(F.size("failed") == 0).drop("failed")


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Typed payload rows that fail any rule, with the rules they fail."""
    return with_failed_rules(typed_payloads(payloads)).where(F.size("failed") > 0)


def cash_token_map(instruments: DataFrame) -> DataFrame:
    """Cash instrument token -> symbol (the universe is a dimension)."""
    return instruments.select("token", "symbol")


def resolve_symbols(bars: DataFrame, instruments: DataFrame, periods: DataFrame) -> DataFrame:
    """Map payload tokens to symbols: cash tokens through the universe, futures tokens through
    the periods of :func:`tapeworks.sources.contracts.contract_periods`, which also name the series.

    A bar's own day decides on its series, so a load across an expiry names all of them right.
    Tokens that match nothing are dropped. Both lookups are dimension tables, joined by token;
    adaptive execution broadcasts them when their measured size is small.
    """
    cash = (bars.where(F.col("exchange") == CASH_EXCHANGE)
            .join(cash_token_map(instruments), "token", "inner")
            .withColumn("fut_series", F.lit(None).cast("string")))
    day = F.to_date("ts")
    now = (day <= F.col("until")) & (F.col("after").isNull() | (day > F.col("after")))
    fut = (bars.where(F.col("exchange") == FUTURES_EXCHANGE).join(periods.where("token != 0"), "token", "inner")
           .where(now).drop("after", "until"))
    return cash.unionByName(fut)


def as_market_rows(records: DataFrame) -> DataFrame:
    """Resolved records with ``market`` and ``trade_date``; what only futures have is NULL for cash."""
    cash = F.col("exchange") == CASH_EXCHANGE
    return records.withColumns({"market": F.when(cash, "cash").otherwise("futures"), "trade_date": F.to_date("ts"),
                                **{c: F.when(~cash, F.col(c)) for c in ("coi", "oi")}}).drop("exchange", "token")


def market_columns(rows: DataFrame, market: str) -> DataFrame:
    """One market's rows in the columns of its bar table."""
    own = ["fut_series", "coi", "oi"] if market == "futures" else []
    return rows.where(F.col("market") == market).select("symbol", "ts", *own[:1], *BAR_COLUMNS, *own[1:], "received_at", "trade_date")


def gated_bars(records: DataFrame) -> DataFrame:
    """The first delivery of every valid bar, with ``state``.

    A symbol's futures are ``held`` on a day that lacks cash or nearest-series records, valid or
    not. One shuffle by symbol and day serves both steps; such a group is one session at most.
    """
    records = records.repartition("symbol", "trade_date")
    day = Window.partitionBy("symbol", "trade_date")
    whole = F.max(F.col("market") == "cash").over(day) & F.max(F.coalesce(F.col("fut_series") == "F1", F.lit(False))).over(day)
    rows = records.withColumn("state", F.when((F.col("market") == "cash") | whole, "stored").otherwise("held")).where(F.size("failed") == 0)
    return first_per_key(rows, ["symbol", "trade_date", "market", "ts", "fut_series"], delivery_order(rows.columns))
