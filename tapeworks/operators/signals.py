"""Per-bar signals as column expressions over a bar joined to its daily context.

The context columns are ``day_high``, ``day_low``, ``day_range``, ``smavol``,
``frame_sum`` and ``frame_n``. A NULL condition takes the "else" value, and the
middle zone is tested explicitly (neither low nor high), never as an ``otherwise``,
so a bar whose close is NULL belongs to no zone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.functions.columns import as_int_dec, dec


def _cut(frac: float) -> Column:
    return F.col("day_range") * F.lit(frac) + F.col("day_low")


def zone_flags(close: str = "close", low_cut: float = params.ZONE_LOW_CUT,
               high_cut: float = params.ZONE_HIGH_CUT, half: float = params.HALF_CUT) -> dict[str, Column]:
    """``ls``/``hs`` (low and high zone) and ``lh``/``hh`` (lower and upper half)."""
    c = F.col(close)
    return {
        "ls": c < _cut(low_cut),
        "hs": c > _cut(high_cut),
        "lh": c <= _cut(half),
        "hh": c > _cut(half),
    }


def is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_false(c: Column) -> Column:
    return F.coalesce(~c, F.lit(False))


def in_zone(zone: str) -> Column:
    """Membership of the total, low, middle or high zone from ``ls``/``hs`` columns."""
    if zone == "t":
        return F.lit(True)
    if zone == "l":
        return is_true(F.col("ls"))
    if zone == "h":
        return is_true(F.col("hs"))
    return is_false(F.col("ls")) & is_false(F.col("hs"))


def narrow_range(limit: float = params.NARROW_RANGE_LIMIT) -> Column:
    """``(high - low) / (high + low) * 100 < limit``: 0.1 means 0.2% of the midpoint."""
    return F.try_divide(F.col("high") - F.col("low"), F.col("high") + F.col("low")) * 100 < F.lit(limit)


def volume_ratio(volume: str = "volume") -> Column:
    """Volume as a multiple of the spike threshold, NULL without one."""
    return F.try_divide(F.col(volume).cast("double"),
                        F.when(F.col("smavol") != 0, F.col("smavol")))


def flag(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def hhmm(ts: str = "ts") -> Column:
    return F.date_format(F.col(ts), "HH:mm")


def in_closing_hour(ts: str = "ts", hour: int = params.CLOSING_HOUR) -> Column:
    return F.hour(F.col(ts)) == F.lit(hour)


def oi_percent() -> Column:
    """Change in open interest as a percent of open interest, as an exact decimal.

    NULL when open interest is 0. Decimals keep daily sums independent of order.
    """
    return F.try_divide(
        as_int_dec(F.col("t_coi"), 22) * dec(100, 3),
        F.when(F.col("t_oi") != 0, as_int_dec(F.col("t_oi"), 20)),
    )


def oi_build_up(lo: int = params.OI_EVENT_LOW, hi: int = params.OI_EVENT_HIGH) -> Column:
    """``lo < coi / oi * 100 < hi``, bounds strict, in integer arithmetic."""
    coi100 = as_int_dec(F.col("t_coi"), 22) * dec(100, 3)
    oi = as_int_dec(F.col("t_oi"), 20)
    return F.coalesce((F.col("t_oi") > 0) & (coi100 > oi * dec(lo, 3)) & (coi100 < oi * dec(hi, 3)),
                      F.lit(False))


def oi_unwinding(lo: int = params.OI_EVENT_LOW, hi: int = params.OI_EVENT_HIGH) -> Column:
    """``-hi < coi / oi * 100 < -lo``, bounds strict, in integer arithmetic."""
    coi100 = as_int_dec(F.col("t_coi"), 22) * dec(100, 3)
    oi = as_int_dec(F.col("t_oi"), 20)
    return F.coalesce((F.col("t_oi") > 0) & (coi100 < -(oi * dec(lo, 3))) & (coi100 > -(oi * dec(hi, 3))),
                      F.lit(False))


def zero_dec() -> Column:
    return F.lit(Decimal(0)).cast("decimal(38,15)")
