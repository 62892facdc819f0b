"""Byte-level BPE: texts to token numbers and back, equal to what rank files prescribe."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tapeworks.llm.words import slices, text_bytes

#: How texts are cut before any merge; the pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes from which a piece is merged on its own.
LONG_PIECE = 1000
#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 500_000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    lines = Path(path).read_bytes().split(b"\n")
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges(NamedTuple):
    """A rank table as arrays: which two tokens make which."""

    single: np.ndarray  # the token of each byte
    pairs: np.ndarray  # sorted: left << 32 | right
    ranks: np.ndarray

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair merges to, or -1."""
        wanted = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[place] == wanted, self.ranks[place], -1)


def merges_of(ranks: dict[bytes, int]) -> Merges:
    """All ways to put a token together from two others."""
    found = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
    pairs, merged = np.array(found or [(-1, -1)], np.int64).T
    return Merges(np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64), pairs.copy(), merged.copy())


def replay_merges(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The token numbers of all pieces, end to end, and where each piece's begin.

    The pieces lie end to end as one row of symbols. An index lists, for every merge that is
    possible somewhere, the positions of its left symbol. The lowest rank is applied to all
    pieces that have it, in each at its first position, and only the pairs that a merge
    touches are looked up again.
    """
    row = merges.single[np.frombuffer(b"".join(pieces), np.uint8)]
    sizes = np.array([len(p) for p in pieces], np.int64)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    after = np.arange(1, len(row) + 1)
    before = np.arange(-1, len(row) - 1)
    ends = np.cumsum(sizes)
    after[ends[sizes > 0] - 1] = -1
    before[(ends - sizes)[sizes > 0]] = -1
    places: dict[int, list[int]] = {}
    waiting: list[int] = []

    def look_up(left: np.ndarray) -> None:
        left = left[left >= 0]
        left = left[after[left] >= 0]
        ranks = merges.of(row[left], row[after[left]])
        able = ranks >= 0
        for rank, at in zip(ranks[able].tolist(), left[able].tolist(), strict=True):
            if rank in places:
                places[rank].append(at)
            else:
                places[rank] = [at]
                heappush(waiting, rank)

    ranks = np.where(after >= 0, merges.of(row, row[after]), -1) if len(row) else row
    order = np.argsort(ranks, kind="stable")
    waiting, starts = (x.tolist() for x in np.unique(ranks[order], return_index=True))
    at_first = dict(zip(waiting, np.split(order, starts[1:]), strict=True)) if waiting else {}
    if at_first.pop(-1, None) is not None:
        waiting = waiting[1:]
    while waiting:
        rank = heappop(waiting)
        left = np.array(places.pop(rank, ()), np.int64)
        if rank in at_first:
            left = np.concatenate([at_first.pop(rank), left])
        left = np.unique(left)
        left = left[(row[left] >= 0) & (after[left] >= 0)]
        left = left[merges.of(row[left], row[after[left]]) == rank]  # else an earlier merge took a symbol
        if not len(left):
            continue
        own = piece[left]
        first = np.concatenate([[True], own[1:] != own[:-1]])
        if not first.all():  # what a merge makes possible may come before the piece's next one
            places[rank] = left[~first].tolist()
            heappush(waiting, rank)
            left = left[first]
        right = after[left]
        row[left], row[right] = rank, -1
        after[left] = beyond = after[right]
        before[beyond[beyond >= 0]] = left[beyond >= 0]
        look_up(np.concatenate([before[left], left]))
    there = row >= 0
    return row[there].astype(np.int32), np.concatenate([[0], np.cumsum(np.bincount(piece[there], minlength=len(pieces)))])


def merge_one(piece: bytes, merges: Merges, table: dict[int, int]) -> np.ndarray:
    """The token numbers of one piece, however long; ``table`` has the merges by pair.

    A heap holds all pairs that can merge, by rank and then place. So the work grows with the
    piece's length and hardly faster, where :func:`replay_merges` would pass over all places of a
    merge once for each of them.
    """
    row = merges.single[np.frombuffer(piece, np.uint8)].tolist()
    size = len(row)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    waiting = [(table[pair], i) for i in range(size - 1) if (pair := row[i] << 32 | row[i + 1]) in table]
    heapify(waiting)
    while waiting:
        rank, left = heappop(waiting)
        right = after[left]
        if row[left] < 0 or right >= size or table.get(row[left] << 32 | row[right]) != rank:
            continue  # an earlier merge took a symbol
        row[left], row[right] = rank, -1
        after[left] = beyond = after[right]
        if beyond < size:
            before[beyond] = left
        for start in (before[left], left):
            if start >= 0 and after[start] < size and (new := table.get(row[start] << 32 | row[after[start]])) is not None:
                heappush(waiting, (new, start))
    tokens = np.array(row, np.int32)
    return tokens[tokens >= 0]


def merge_all(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`replay_merges`, with long pieces merged each on its own."""
    long = [i for i, p in enumerate(pieces) if len(p) >= LONG_PIECE]
    tokens, first = replay_merges([p if len(p) < LONG_PIECE else b"" for p in pieces], merges)
    if not long:
        return tokens, first
    table = dict(zip(merges.pairs.tolist(), merges.ranks.tolist(), strict=True))
    parts = np.split(tokens, first[1:-1])
    for i in long:
        parts[i] = merge_one(pieces[i], merges, table)
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _ragged(values: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``values`` end to end, and their lengths."""
    lengths = first[chosen + 1] - first[chosen]
    ends = np.cumsum(lengths)
    return values[np.arange(lengths.sum()) + np.repeat(first[chosen] - ends + lengths, lengths)], lengths


class Known:
    """The tokens of pieces met before."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.tokens, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, pieces: list[str], whole: dict[bytes, int], merges: Merges) -> None:
        """Work out the tokens of pieces that are new; one that is a token stays one."""
        raw = [p.encode() for p in pieces]
        tokens, first = merge_all([b"" if r in whole else r for r in raw], merges)
        ready = np.array([whole.get(r, -1) for r in raw], np.int32)
        alone = np.flatnonzero(ready >= 0)
        tokens = np.insert(tokens, first[alone], ready[alone])
        ends = np.cumsum(np.diff(first) + (ready >= 0))
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces)), strict=True))
        self.first = np.concatenate([self.first, len(self.tokens) + ends])
        self.tokens = np.concatenate([self.tokens, tokens])


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, back: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token numbers) of every text, without special tokens.

    Pieces that the pattern finds are encoded separately, each distinct one once as long as the
    worker remembers it. Null and empty texts have no tokens. The rank table is sent to every
    task; it is as large as the vocabulary, whatever the corpus. With ``back``, ``decoded`` has
    what :func:`decode` makes of the numbers, without another pass. Other columns are ignored.
    """
    # tasks of one worker share what they learned
    sent = docs.sparkSession.sparkContext.broadcast((ranks, merges_of(ranks), names_of(ranks) if back else None, Known()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, merges, names, known = sent.value
        find = regex.compile(pattern).findall
        for batch in batches:
            texts = text_bytes(batch)
            for part in slices(texts, 1 << 22):
                pieces = [find(t.decode()) if t else [] for t in texts[part]]
                if len(known.places) > REMEMBERED:
                    known.forget()
                if new := list(set(chain.from_iterable(pieces)).difference(known.places)):
                    known.learn(new, whole, merges)
                counts = np.array([len(p) for p in pieces])
                chosen = np.fromiter(map(known.places.__getitem__, chain.from_iterable(pieces)), np.int64, counts.sum())
                del pieces
                ids, lengths = _ragged(known.tokens, known.first, chosen)
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
                columns = [batch.column("doc_id")[part], pa.ListArray.from_arrays(ends.astype(np.int32), ids)]
                if back:
                    columns.append(pa.array(_texts(ids, ends, names), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][:len(columns)])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>" + ", decoded binary" * back)


def names_of(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token, by its number."""
    names = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        names[rank] = token
    return names


def _texts(ids: np.ndarray, ends: np.ndarray, names: list[bytes]) -> list[bytes]:
    return [b"".join(map(names.__getitem__, ids[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that each row's ``ids`` stand for (null for null)."""
    table = tokens.sparkSession.sparkContext.broadcast(names_of(ranks))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema) + ", decoded binary"

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            texts = _texts(ids.values.to_numpy(), ids.offsets.to_numpy(), table.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False))], [*batch.schema.names, "decoded"])

    return tokens.mapInArrow(decoded, schema)
