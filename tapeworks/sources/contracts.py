"""The derivatives contract master: futures rows, expiry ladders and token lookup.

The master is a dimension of a few thousand contracts. Of the joins with it, only
the one with an expiry ladder asks for a broadcast: a ladder has nine rows at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.functions.columns import trimmed

FUTURES_INSTRUMENTS = ("FUTIDX", "FUTSTK")


def parse_expiry(col: str = "expiry") -> F.Column:
    """``dd-MMM-yyyy`` after trimming, month in any letter case; NULL if unparsable."""
    return F.try_to_date(trimmed(col), "dd-MMM-yyyy")


def contract_master_futures(master: DataFrame) -> DataFrame:
    """Index and stock futures with parsed expiry dates; options dropped."""
    return master.where(F.col("instrument").isin(*FUTURES_INSTRUMENTS)).select(
        "token", "instrument", "symbol", "trading_symbol", parse_expiry().alias("expiry"), "lot_size")


def ladder_index(symbol: F.Column) -> F.Column:
    """The index whose expiries a symbol's futures follow."""
    own = [i for i in params.LADDER_INDICES if i != params.MAIN_INDEX]
    return F.when(symbol.isin(*own), symbol).otherwise(F.lit(params.MAIN_INDEX))


def expiry_ladder(master: DataFrame, as_of: dt.date | str, depth: int = 3) -> DataFrame:
    """Each ladder index's ``depth`` earliest distinct expiries on or after ``as_of``.

    Returns ``(index, fut_series, expiry, suffix)`` where ``suffix`` is the last 8
    characters of the index's trading symbol for that expiry (``yyMMMFUT``).
    """
    fut = contract_master_futures(master).where(
        (F.col("instrument") == "FUTIDX") & F.col("symbol").isin(*params.LADDER_INDICES)
        & (F.col("expiry") >= F.lit(as_of).cast("date")))
    per_expiry = fut.groupBy(F.col("symbol").alias("index"), "expiry").agg(
        F.min("trading_symbol").alias("_ts"))
    w = Window.partitionBy("index").orderBy("expiry")
    return (
        per_expiry.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= depth)
        .select("index", F.concat(F.lit("F"), F.col("_rank").cast("string")).alias("fut_series"),
                "expiry", F.expr("right(_ts, 8)").alias("suffix"))
    )


def contract_ladder(instruments: DataFrame, master: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each futures symbol's F1 to F3 contract names and tokens as of a date.

    Symbols with futures root ``'0'`` have none. The three indices look tokens up
    among index futures, all others among stock futures; the least token of a
    matching trading symbol wins, 0 when there is none.
    """
    syms = instruments.where(F.col("fut_root") != "0").select(
        "symbol", "fut_root", ladder_index(F.col("symbol")).alias("index"))
    ladder = F.broadcast(expiry_ladder(master, as_of))  # three indices, three expiries each
    named = syms.join(ladder, "index", "inner").withColumn(
        "trading_symbol", F.concat(F.col("fut_root"), F.col("suffix")))
    named = named.withColumn(
        "_kind", F.when(F.col("symbol").isin(*params.LADDER_INDICES), F.lit("FUTIDX"))
        .otherwise(F.lit("FUTSTK")))
    tokens = (master.where(F.col("instrument").isin(*FUTURES_INSTRUMENTS))
              .groupBy(F.col("instrument").alias("_kind"), "trading_symbol")
              .agg(F.min("token").alias("token")))
    out = named.join(tokens, ["_kind", "trading_symbol"], "left")
    return out.select("symbol", "fut_series", "expiry", "trading_symbol",
                      F.coalesce(F.col("token"), F.lit(0).cast("bigint")).alias("token"))


def contract_periods(instruments: DataFrame, master: DataFrame, depth: int = 3) -> DataFrame:
    """The days on which each contract is a symbol's F1, F2 or F3.

    An index contract is the nearest from the day after the expiry before it up to its own; the
    next one from the expiry before that; and so on. So one table tells every bar's series by its
    token and day, however many days there are. Returns ``token``, ``symbol``, ``fut_series``,
    ``after`` (exclusive; NULL: always) and ``until`` (inclusive).
    """
    fut = contract_master_futures(master).where((F.col("instrument") == "FUTIDX") & F.col("symbol").isin(*params.LADDER_INDICES) & F.col("expiry").isNotNull())
    w = Window.partitionBy("index").orderBy("expiry")
    back = lambda n: F.lag("expiry", n).over(w) if n else F.col("expiry")
    names = [F.struct(F.lit(f"F{n + 1}").alias("fut_series"), back(n + 1).alias("after"), back(n).alias("until")) for n in range(depth)]
    periods = (fut.groupBy(F.col("symbol").alias("index"), "expiry").agg(F.expr("right(min(trading_symbol), 8)").alias("suffix"))
               .select("index", "suffix", F.array(*names).alias("series")).select("index", "suffix", F.inline("series")).where("until is not null"))
    named = instruments.where("fut_root != '0'").select("symbol", "fut_root", ladder_index(F.col("symbol")).alias("index")).join(periods, "index")
    kind = F.when(F.col("symbol").isin(*params.LADDER_INDICES), "FUTIDX").otherwise("FUTSTK")
    tokens = (master.where(F.col("instrument").isin(*FUTURES_INSTRUMENTS)).groupBy(F.col("instrument").alias("_kind"), "trading_symbol")
              .agg(F.min("token").alias("token")))
    return named.select("symbol", "fut_series", "after", "until", kind.alias("_kind"), F.concat("fut_root", "suffix").alias("trading_symbol")).join(
        tokens, ["_kind", "trading_symbol"]).select("token", "symbol", "fut_series", "after", "until")


def trim_symbol(df: DataFrame) -> DataFrame:
    return df.withColumn("symbol", trimmed("symbol"))
