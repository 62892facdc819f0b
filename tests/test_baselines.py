"""The per-minute spike test against exact rational arithmetic, at the boundary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.operators import baselines


def test_spike_floor_is_exact_at_the_threshold(spark):
    factor = params.VOLUME_FACTOR
    # Three earlier days; the fourth and fifth days' lagged frame is days one and two
    # (span 2, gap 2). Their volumes make the threshold an exact integer, 1648, and a
    # non-integer one with a fraction just below one half.
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    daily = spark.createDataFrame(
        [("A", days[0], 100_000), ("A", days[1], 100_000), ("A", days[2], 7),
         ("A", days[3], 1), ("A", days[4], 1),
         ("B", days[0], 99_999), ("B", days[1], 100_000), ("B", days[2], 7),
         ("B", days[3], 1), ("B", days[4], 1)],
        "symbol string, trade_date date, day_volume long")
    ctx = baselines.with_volume_baseline(daily, span=2, gap=2, factor=factor)
    volumes = F.array(*[F.lit(v).cast("long") for v in (0, 1, 1647, 1648, 1649, 1650, 10**12)])
    got = (ctx.withColumn("volume", F.explode(volumes))
           .select("symbol", "trade_date", "volume", "frame_sum", "frame_n",
                   baselines.threshold_exceeded(F.col("volume")).alias("spike"))
           .collect())
    assert got
    frac = Fraction(Decimal(factor))
    for r in got:
        if r.frame_n:
            expected = r.frame_sum > 0 and r.volume > frac * Fraction(r.frame_sum, r.frame_n)
        else:
            expected = False
        assert r.spike == expected, r
    at = [r for r in got if r.symbol == "A" and r.trade_date == days[3] and r.volume in (1648, 1649)]
    assert {r.volume: r.spike for r in at} == {1648: False, 1649: True}
