"""Splitting many texts into words at once, on the bytes of a whole batch.

Each word gets a 64-bit key: equal words have equal keys, whatever batch or machine they
are in. Keys come from running sums over the batch, so the work per byte is a few array
operations, and the key of a word's first or last letters costs no more than the word's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses
#: Space and the control characters tab to carriage return.
BLANK = bytes([0x20, *range(0x09, 0x0E)])
#: Blanks and ASCII punctuation.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]  # A-Z count as a-z
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < size:
        table = np.full(max(size, 1 << 20), base, np.uint64)
        table[0] = 1
        have = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return have[:size]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of a key over all of it; different keys stay different."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


class Words(NamedTuple):
    """The words of a batch, in order. Text i holds words ``first[i]`` to ``first[i + 1]``."""

    keys: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes
    sums: np.ndarray

    def part(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Keys of byte ranges of the batch."""
        inverse = _power_table(pow(BASE, -1, 2**64), len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])


def split(texts: list[bytes | None], separators: bytes = BLANK) -> Words:
    """The words between ``separators``; a null text has none."""
    texts = [t or b"" for t in texts]
    data = b" " + b" ".join(texts) + b" "
    raw = np.frombuffer(data, np.uint8)
    apart = np.zeros(256, np.int8)
    apart[list(separators)] = 1
    turns = np.diff(apart[raw])
    starts, ends = np.flatnonzero(turns == -1) + 1, np.flatnonzero(turns == 1) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LETTERS[raw] * _power_table(BASE, len(raw)), out=sums[1:])
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    words = Words(None, np.searchsorted(starts, begins), starts, ends, data, sums)
    return words._replace(keys=words.part(starts, ends))


def slices(texts: list[bytes | None], size: int = 1 << 20) -> Iterator[slice]:
    """Runs of texts of about ``size`` bytes; a longer text is a run of its own."""
    start = held = 0
    for i, t in enumerate(texts):
        if held and held + len(t or b"") > size:
            yield slice(start, i)
            start, held = i, 0
        held += len(t or b"") + 1
    if start < len(texts):
        yield slice(start, len(texts))


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A text column's UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()
