"""Wall-clock times written in several ways."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = r"[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?\z"
#: What a time may look like, and which groups are its year, month and day. The year's place tells
#: them apart, so day and month are never taken for each other.
FORMATS = (
    (r"^(\d{4})-(\d{2})-(\d{2})" + _CLOCK, (1, 2, 3)),
    (r"^(\d{2})-(\d{2})-(\d{4})" + _CLOCK, (3, 2, 1)),
    (r"^(\d{2})/(\d{2})/(\d{4})" + _CLOCK, (3, 2, 1)),
)


def read_time(text: Column) -> Column:
    """A time in any of ``FORMATS``, in whole seconds; NULL if it is in none, or doesn't exist."""
    out = F.lit(None).cast("timestamp_ntz")
    for pattern, date in FORMATS:
        part = [F.regexp_extract(text, pattern, i).try_cast("int") for i in (*date, 4, 5, 6)]
        stamp = F.try_make_timestamp_ntz(*part[:5], F.coalesce(part[5], F.lit(0)))
        out = F.when(text.rlike(pattern), F.when(F.coalesce(part[5], F.lit(0)) < 60, stamp)).otherwise(out)
    return out
