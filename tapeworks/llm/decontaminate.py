"""Benchmark passages found in documents, also when some of their words were changed.

Comparing every item with every place by edit distance is out of reach. A random walk
turns a run of words into a longer row in which few edits make few positions differ; rows
that agree at some sampled positions are candidates, and enough walks are tried to find the
share ``RECALL`` of passages changed as much as allowed. Candidates are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.words import NOT_ALPHANUMERIC, Words, mix, slices, split, text_bytes

SIMILARITY = 0.8
MIN_WORDS = 5
RECALL = 0.995
SAMPLED = 3
#: Bytes of items that are looked for in one pass over the documents.
PASS_BYTES = 4_000_000


class Sizes(NamedTuple):
    """Items of about one length, and the walks that look for them."""

    items: np.ndarray  # their numbers
    length: int  # words of a window: those of the shortest
    run: int  # words in a row that no edit touches, in any passage that is close enough
    runs: np.ndarray  # sorted keys of all such runs of the items
    run_items: np.ndarray  # for each, its item's place in ``items``
    run_places: np.ndarray  # and where it starts in the item
    moves: np.ndarray  # (walk, step): what a word's key is multiplied by; the top bit says if the walk goes on
    taken: np.ndarray  # (walk, step): the positions compared
    rows: np.ndarray  # the items' sampled rows (walk, item)


class Benchmark(NamedTuple):
    ids: np.ndarray
    texts: list[np.ndarray]  # word numbers
    edits: np.ndarray
    known: np.ndarray  # sorted word keys; word number i has key i - 1
    sizes: list[Sizes]


def walk(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, moves: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """For each walk and start, a number for the words at the sampled steps.

    ``words`` are keys by :func:`_spread`. Whether a walk goes on to the next word is drawn by
    a hash of the word and the step, so that no table of all words is needed.
    """
    at = np.repeat(starts[None].astype(np.int64), len(moves), 0)
    ends = np.minimum(ends, starts + length)
    rows = np.zeros(at.shape, np.uint64)
    end = _spread(np.zeros(1, np.int64))[0]
    for step in range(moves.shape[1]):
        word = np.where(at < ends, words[np.minimum(at, len(words) - 1)], end)
        now = np.flatnonzero(taken[:, step])
        rows[now] = rows[now] * np.uint64(0x9E3779B97F4A7C15) + word[now]
        at += ((word * moves[:, step, None]) >> np.uint64(63)).astype(np.int64)
    return rows


def _spread(numbers: np.ndarray) -> np.ndarray:
    """Word numbers as keys with all bits in use."""
    return mix(numbers.astype(np.uint64) + np.uint64(1))


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest words changed, added or left out that turn ``item`` into some run of ``text``."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.concatenate([[i], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


def _changed(item: np.ndarray, edits: int, draw: np.random.Generator) -> np.ndarray:
    words = item.tolist()
    for at, kind in zip(draw.integers(0, len(words), edits), draw.integers(0, 3, edits), strict=True):
        at = min(at, len(words) - 1)
        words[at:at + (kind != 1)] = [] if kind == 2 and len(words) > 1 else [0]
    return np.array(words)


def prepare(ids: list[int], texts: list[bytes | None], similarity: float = SIMILARITY, seed: int = 0) -> Benchmark:
    """What is needed to look for these items; those under ``MIN_WORDS`` words are left out."""
    split_up = split(texts, NOT_ALPHANUMERIC)
    runs = [split_up.keys[a:b] for a, b in zip(split_up.first[:-1], split_up.first[1:], strict=True)]
    kept = [i for i, r in enumerate(runs) if len(r) >= MIN_WORDS and ids[i] is not None]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(runs[i] for i in kept)]))
    items = [np.searchsorted(known, runs[i]) + 1 for i in kept]
    lengths = np.array([len(x) for x in items], int)
    edits = np.floor((1 - similarity) * lengths + 1e-9).astype(int)
    draw, sizes, order = np.random.default_rng(seed), [], np.argsort(lengths, kind="stable")
    while len(order):
        length = int(lengths[order[0]])
        some, order = order[lengths[order] <= length * 1.15], order[lengths[order] > length * 1.15]
        steps = 2 * length

        def walks(n: int, length=length, steps=steps) -> tuple[np.ndarray, np.ndarray]:
            taken = np.zeros((n, steps), bool)
            np.put_along_axis(taken, np.argsort(draw.random((n, steps)), 1)[:, :SAMPLED], True, 1)
            return draw.integers(0, 2**64, (n, steps), np.uint64) | np.uint64(1), taken

        def rows(texts: list[np.ndarray], moves: np.ndarray, taken: np.ndarray, length=length) -> np.ndarray:
            ends = np.cumsum([len(t) for t in texts])
            return walk(_spread(np.concatenate(texts)), ends - [len(t) for t in texts], ends, length, moves, taken)

        trial = walks(64)
        tried = [items[i] for i in draw.choice(some, 64)]
        worst = [_changed(t, int(edits[some].max()), draw) for t in tried]
        found = max(0.02, float((rows(tried, *trial) == rows(worst, *trial)).mean()))
        own = walks(math.ceil(math.log(1 - RECALL) / math.log(1 - min(found, 0.9))))
        run = int(min(-(-(lengths[i] - edits[i]) // (edits[i] + 1)) for i in some))
        keys = [_run_keys(items[i], run) for i in some]
        places = np.concatenate([np.arange(len(k)) for k in keys])
        of = np.repeat(np.arange(len(some)), [len(k) for k in keys])
        keys = np.concatenate(keys)
        by_key = np.argsort(keys, kind="stable")
        sizes.append(Sizes(some, length, run, keys[by_key], of[by_key], places[by_key], *own, rows([items[i] for i in some], *own)))
    return Benchmark(np.array([ids[i] for i in kept], np.int64), items, edits, known, sizes)


def _run_keys(words: np.ndarray, run: int) -> np.ndarray:
    """A key for the ``run`` words from each place on; 0 if one isn't a benchmark word."""
    n = max(0, len(words) - run + 1)
    keys, there = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(run):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n].astype(np.uint64)
        there &= words[i:i + n] > 0
    return np.where(there, keys, 0)


def _numbers(words: Words, known: np.ndarray) -> np.ndarray:
    """Word numbers of the benchmark's words, 0 for all others."""
    bits = np.zeros(1 << 16, bool)
    bits[(known >> np.uint64(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(bits[(words.keys >> np.uint64(48)).astype(np.int64)])
    place = np.minimum(np.searchsorted(known, words.keys[maybe]), len(known) - 1)
    out = np.zeros(len(words.keys), np.int64)
    out[maybe] = np.where(known[place] == words.keys[maybe], place + 1, 0)
    return out


def search(texts: list[bytes | None], benchmark: Benchmark) -> list[tuple[int, int, int]]:
    """(text, item, edits) for every passage found, the closest of each text and item."""
    words = split(texts, NOT_ALPHANUMERIC)
    if not len(words.keys) or not benchmark.sizes:
        return []
    numbers = _numbers(words, benchmark.known)
    keys_of_words = _spread(numbers)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    best: dict[tuple[int, int], int] = {}
    runs = {run: _run_keys(numbers, run) for run in {s.run for s in benchmark.sizes}}
    for s in benchmark.sizes:
        # a close passage has a run that no edit touched; it says where the window may start
        keys = runs[s.run]
        held = np.flatnonzero(keys)
        low, high = (np.searchsorted(s.runs, keys[held], side) for side in ("left", "right"))
        times = high - low
        seen = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at = np.repeat(held, times)
        starts = np.maximum(at - s.run_places[seen], words.first[text[at]])
        pairs = np.unique(np.stack([s.run_items[seen], starts], 1), axis=0)
        tried = []
        for block in np.array_split(pairs, len(pairs) // 20_000 + 1):
            rows = walk(keys_of_words, block[:, 1], words.first[text[block[:, 1]] + 1], s.length, s.moves, s.taken)
            tried += block[(rows == s.rows[:, block[:, 0]]).any(0)].tolist()
        done = {}
        for place, start in tried:
            item = int(s.items[place])
            edits, size = int(benchmark.edits[item]), len(benchmark.texts[item])
            if start <= done.get(item, -1):
                continue  # lies within the part that was compared from an earlier start
            t = int(text[start])
            begin, end = max(words.first[t], start - edits), min(words.first[t + 1], start + size + 2 * edits + 1)
            done[item] = min(start + edits, int(words.first[t + 1]) - 1)
            apart = edit_distance(benchmark.texts[item], numbers[begin:end])
            if apart <= edits:
                best[t, item] = min(apart, best.get((t, item), apart))
    return [(t, int(benchmark.ids[i]), e) for (t, i), e in best.items()]


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits``: benchmark items that documents hold a passage of.

    A passage counts if at most ``1 - similarity`` of the item's words must be changed, added
    or left out to get it; case and punctuation don't matter. Each pair comes once (again for
    repeated document rows). Items under ``MIN_WORDS`` words and null or empty texts match
    nothing. Documents are read once for every ``PASS_BYTES`` of items and never shuffled.
    """
    context = docs.sparkSession.sparkContext
    items = items.selectExpr("cast(item_id as long) item_id", "text").where("item_id is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    out = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        sent = context.broadcast(prepare([r["item_id"] for r in rows], [(r["text"] or "").encode() for r in rows], similarity))

        def found(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, ids = text_bytes(batch), batch.column("doc_id").to_pylist()
                for part in slices(texts):
                    hits = [(ids[part][t], i, e) for t, i, e in search(texts[part], sent.value)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                        zip(*hits, strict=True) if hits else ([], [], []), (pa.int64(), pa.int64(), pa.int32()), strict=True)], ["doc_id", "item_id", "edits"])

        hits = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(found, "doc_id long, item_id long, edits int")
        out = hits if out is None else out.union(hits)
    return out


def remove_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no benchmark passage; rows with a null ``doc_id`` stay."""
    return docs.join(find_leaks(docs, items, similarity).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
