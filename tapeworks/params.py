"""Constants that define the signals, kept in one place as overridable defaults.

Every value here is a default of a function parameter somewhere in the library.
"""

from __future__ import annotations

from decimal import Decimal

# Trailing window of daily volumes behind the volume baseline, in trading days.
DEFAULT_SPAN = 60

# Days between the newest day in the baseline frame and the day it is applied to:
# the frame ends two rows back, so neither today nor yesterday is in it.
BASELINE_GAP = 2

# Per-minute spike threshold as a fraction of the daily baseline volume
# (about 6.18 average minutes of a 375-minute session).
VOLUME_FACTOR = Decimal("0.01648")

# Fractions of the day's range that bound the low and high zones, and the midpoint
# that splits the range into a lower and an upper half.
ZONE_LOW_CUT = 0.3
ZONE_HIGH_CUT = 0.7
HALF_CUT = 0.5

# A bar is narrow when (high - low) / (high + low) * 100 is below this value.
NARROW_RANGE_LIMIT = 0.1

# The closing activity window: bars in this hour of the day.
CLOSING_HOUR = 15

# Open-interest change, in percent of open interest, that counts as build-up
# (strictly between the bounds) or unwinding (strictly between their negatives).
OI_EVENT_LOW = 1
OI_EVENT_HIGH = 10

# Session bounds as seconds of the day: 09:15:00 and 15:29:00.
SESSION_OPEN = 9 * 3600 + 15 * 60
SESSION_LAST = 15 * 3600 + 29 * 60

# Futures series names, nearest expiry first.
FUTURES_SERIES = ("F1", "F2", "F3")

# History read before the first output date of an incremental feature run.
HISTORY_DAYS = 120

# Window of the rolling futures statistics: n preceding rows plus the current one.
DEFAULT_SD_ROLLING = 90

# Legacy adaptive spikes: a bar spikes when its ratio exceeds this multiple of the
# mean of its recent ratios.
ADAPTIVE_K = Decimal("3.82")

# Indices whose futures have their own expiry ladder; every other symbol uses the
# main index's ladder.
MAIN_INDEX = "TOPIDX"
LADDER_INDICES = ("TOPIDX", "BANKIX", "FINIX")

# The flag value that selects a symbol for feature generation.
FEATURE_FLAG = "Yes"
