"""Small column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def second_of_day(ts: str | Column) -> Column:
    """Seconds since midnight of a wall-clock timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def positive_finite(c: Column) -> Column:
    """True when a price is present, not NaN and above zero."""
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def non_negative(c: Column) -> Column:
    """True when a quantity is present and at least zero (NaN fails for doubles)."""
    return c.isNotNull() & (c >= 0)


def non_negative_number(c: Column) -> Column:
    """As :func:`non_negative` for double columns, where NaN must fail too."""
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def dec(value: int | str | Decimal, precision: int = 38, scale: int = 0) -> Column:
    """A decimal literal of a fixed type, for exact comparisons."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def as_int_dec(c: Column, precision: int = 20) -> Column:
    """An integral column as a decimal, so products never overflow 64 bits."""
    return c.cast(f"decimal({precision},0)")


def fraction(value: Decimal) -> tuple[int, int]:
    """Numerator and denominator of a decimal constant, e.g. 0.01648 -> (1648, 100000)."""
    sign, digits, exponent = value.as_tuple()
    numerator = int("".join(map(str, digits))) * (-1 if sign else 1)
    if exponent >= 0:
        return numerator * 10**exponent, 1
    return numerator, 10 ** (-exponent)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order``.

    A ``row_number() = 1`` filter, which Spark plans as a group limit before the
    shuffle, so repeated rows are dropped map-side where possible.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def trimmed(name: str) -> Column:
    """Strip spaces, tabs and line breaks around a text value."""
    return F.regexp_replace(F.col(name), r"^[\s]+|[\s]+$", "")
