"""Sets of cut positions that give their n-th member at once.

The set is kept as compressed bitmaps keep theirs: positions with the same upper bits share a
container, which is a sorted array, a bitmap or a list of runs, whichever takes the least room.
Running counts over the containers, and within each, lead from a rank to its position without
unpacking anything else.
"""

from __future__ import annotations

import numpy as np

#: Positions that one container covers.
SPAN = 1 << 16
#: Bits of a bitmap's word.
WORD = 64


class ArrayContainer:
    """Few members: their sorted offsets."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)
        self.nbytes = self.members.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks].astype(np.int64)


class RunContainer:
    """Neighbours in long rows: where each row starts, and how many members come before it."""

    def __init__(self, members: np.ndarray):
        starts = np.flatnonzero(np.diff(members, prepend=-2) != 1)
        self.starts, self.before = members[starts].astype(np.uint16), starts.astype(np.uint16)
        self.nbytes = self.starts.nbytes + self.before.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return self.starts[run].astype(np.int64) + ranks - self.before[run]


class BitmapContainer:
    """Many members: a bit for every offset, and how many members come before each word."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(SPAN, np.uint8)
        bits[members] = 1
        self.bits = np.packbits(bits, bitorder="little").reshape(-1, WORD // 8)
        counts = np.bincount(members // WORD, minlength=SPAN // WORD)
        self.before = np.concatenate([[0], np.cumsum(counts)[:-1]])
        self.nbytes = self.bits.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, side="right") - 1
        seen = np.cumsum(np.unpackbits(self.bits[word], axis=1, bitorder="little"), axis=1, dtype=np.int16)
        return word * WORD + (seen > (ranks - self.before[word])[:, None]).argmax(1)


def container(members: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest container for sorted offsets below ``SPAN``."""
    runs = 1 + np.count_nonzero(np.diff(members) != 1)
    sizes = {RunContainer: 4 * runs, ArrayContainer: 2 * len(members), BitmapContainer: SPAN // 8}
    return min(sizes, key=sizes.get)(members)


class BoundarySet:
    """A set of positions, made from sorted, distinct ones."""

    def __init__(self, positions: np.ndarray):
        keys = positions // SPAN
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.keys = keys[starts]
        self.before = starts
        self.containers = [container(part % SPAN) for part in np.split(positions, starts[1:])] if len(starts) else []

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with these ranks; the least member has rank 0."""
        ranks = np.asarray(ranks, np.int64)
        which = np.searchsorted(self.before, ranks, side="right") - 1
        out = np.empty(len(ranks), np.int64)
        order = np.argsort(which, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(which[order])) + 1):
            if len(part):
                i = which[part[0]]
                out[part] = self.keys[i] * SPAN + self.containers[i].select(ranks[part] - self.before[i])
        return out
