"""Bar-level averages across days, against a plain walk over made-up bars."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tapeworks.operators import legacy
from tests.test_jobs import CASH_SCHEMA, bar

DAY = dt.date(2024, 1, 2)


@pytest.mark.parametrize("span", [1, 4, 60])
def test_averages_and_absorption_across_days(spark, span):
    draw, rows = random.Random(6), []
    for symbol, most in (("THIN", 2), ("MIXED", 9), ("DENSE", 90)):  # bars a day at most
        for d in range(12):
            for m in sorted(draw.sample(range(370), draw.randrange(1, most + 1))):
                r = list(bar(symbol, DAY + dt.timedelta(days=d), m, draw.choice((0, 0, 5, 40, 3000)), close=draw.choice((99.2, 100.0, 100.9))))
                r[3] = draw.choice((100.1, 101.0))
                r[4] = 100.0 if r[3] == 100.1 else 99.0
                rows.append(tuple(r))
    four = lambda x: Decimal(x).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    want = {}
    for symbol in ("THIN", "MIXED", "DENSE"):
        bars = sorted((r for r in rows if r[0] == symbol), key=lambda r: r[1])
        ratios = []
        for i, r in enumerate(bars):
            frame = [b[7] for b in bars[max(0, i - span):i + 1]]
            ratios.append(four(Decimal(r[7]) * len(frame) / sum(frame)) if sum(frame) else None)
            known = [x for x in ratios[max(0, i - span):] if x is not None]
            limit = four(Decimal("1.5") * sum(known) / len(known)) if known else None
            spike = ratios[-1] is not None and ratios[-1] > limit
            day = [b for b in bars if b[1].date() == r[1].date()]
            low, high = min(b[4] for b in day), max(b[3] for b in day)
            pct = round((r[3] - r[4]) / ((r[3] + r[4]) / 2) * 100, 2)
            want[symbol, r[1]] = (sum(frame) / len(frame), None if ratios[-1] is None else float(ratios[-1]), spike and pct < 0.2, pct,
                                  low + 0.3 * (high - low) <= r[5] <= low + 0.7 * (high - low))
    got = legacy.midpoint_absorption(spark.createDataFrame(rows, CASH_SCHEMA), 0.2, span, Decimal("1.5")).collect()
    assert {(r["symbol"], r["ts"]): (r["smavolume"], r["volume_ratio"], r["absorption"], r["range_m"], r["mid_zone"]) for r in got} == want
    assert len(got) == len(rows) and any(r["absorption"] for r in got)
