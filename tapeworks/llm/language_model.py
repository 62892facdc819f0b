"""Texts scored by a weighted backoff automaton over the words of the corpus.

The automaton's states are contexts: the last words read, up to two. A state has an arc for
every word that the corpus has after it; for any other word a failure arc leads, at a cost, to
the next shorter context. An arc's weight is ``(n + strength * shorter) / (of + strength)``,
the failure arc's ``strength / (of + strength)``: ``n`` counts the word after the context,
``of`` the context, and ``shorter`` is the word's weight after the next shorter context. The
probabilities of all words after a context add up to 1.

The automaton of the whole corpus fits on no machine. Its counts are dealt out by n-gram, and
texts are read in blocks: a block asks for the counts of its n-grams, each once, and tells how
often it adds to them. From the answers it builds the states and arcs that its own texts can
reach, and reads each text once from left to right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.words import mix, slices, split, text_bytes

#: Words of the longest n-grams.
ORDER = 3
#: How many occurrences of a context of one word, and of two, the next shorter one counts for.
STRENGTHS = (1000.0, 4.0)
#: The end of a text, and what stands before it, as words.
END_WORD = np.int64(-1)
START_WORD = np.uint64(1)
#: Bytes of text in a block, and for each part that the n-grams are dealt to.
BLOCK = 1 << 23
#: Different words that a task counts before it hands them on.
COUNTED = 8_000_000
#: A phrase's key has so many bits more than the number of the corpus's bytes. There are fewer
#: phrases than bytes, so less than one phrase in 2**16 is taken for another.
SPARE_BITS = 16
#: Words that are read in one go. A longer text is read in several runs side by side.
RUN = 256

#: A block's message to a part: keys and counts of n-grams. Its texts travel as a message without keys.
MESSAGE = pa.schema([("place", pa.int64()), ("block", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()), ("texts", pa.binary())])
MESSAGE_DDL = "place long, block long, part long, keys binary, counts binary, texts binary"
SCORES_DDL = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def tokens_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words with an end after each text, and where each text starts."""
    tokens, sizes = [], [[0]]
    for part in slices(texts):
        words = split(texts[part])
        tokens.append(np.insert(words.keys.view(np.int64), words.first[1:], END_WORD))
        sizes.append(np.diff(words.first) + 1)
    return np.concatenate(tokens), np.cumsum(np.concatenate(sizes))


def grams_of(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row for each length up to ``ORDER``: the key of the n-gram that ends at each word."""
    out = [tokens.view(np.uint64)]
    before = out[0]
    for length in range(2, ORDER + 1):
        before = np.concatenate([[START_WORD], before[:-1]])
        before[first[:-1]] = START_WORD
        out.append(mix(out[-1] * np.uint64(0x9E3779B97F4A7C15) + mix(before + np.uint64(length))))
    return np.stack(out)


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key once, with the sum of its counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def count_words(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` of all words, and of one end for each text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            rows = text_bytes(batch)
            for part in slices(rows, 1 << 22):
                held.append(np.unique(tokens_of(rows[part])[0], return_counts=True))
                if sum(len(keys) for keys, _ in held) > COUNTED:
                    held = [add_up(*zip(*held, strict=True))]
                    if len(held[0][0]) > COUNTED // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["key", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in add_up(*zip(*held, strict=True))], ["key", "n"])

    return texts.select("text").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def shorten(grams: np.ndarray, bits: int) -> np.ndarray:
    """N-grams' keys, those of phrases with so many bits, and above them words with all but one."""
    return np.concatenate([grams[:1] | np.uint64(2**63), grams[1:] >> np.uint64(64 - bits)])


def deal(keys: np.ndarray, parts: int, bits: int) -> list[np.ndarray]:
    """For each part, the places of its keys; both phrases and words are dealt out evenly."""
    middle = int(np.searchsorted(keys, np.uint64(2**63)))
    cuts = []
    for a, b, low, span in ((0, middle, 0, 2**bits), (middle, len(keys), 2**63, 2**63)):
        ends = np.array([low + i * (span // parts + 1) for i in range(1, parts)], np.uint64)
        cuts.append(np.split(np.arange(a, b), np.searchsorted(keys[a:b], ends)))
    return [np.concatenate(c) for c in zip(*cuts, strict=True)]


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers: their first bytes, their second ones and so on, each compressed by itself.

    Before these stand how many numbers and how many bytes of each there are, and the compressed lengths.
    """
    used = (int(numbers.max(initial=0)).bit_length() + 7) // 8
    planes = numbers.view(np.uint8).reshape(-1, 8).T[:used]
    packed = [pa.compress(plane.tobytes(), codec="zstd", asbytes=True) for plane in planes]
    return np.array([len(numbers), used, *map(len, packed)], np.uint32).tobytes() + b"".join(packed)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers given to :func:`pack`, as unsigned ones."""
    size, used = np.frombuffer(packed, np.uint32, 2).tolist()
    out = np.zeros((size, 8), np.uint8)
    start = 8 + 4 * used
    for i, length in enumerate(np.frombuffer(packed, np.uint32, used, 8).tolist()):
        out[:, i] = np.frombuffer(pa.decompress(packed[start:start + length], size, codec="zstd", asbytes=True), np.uint8)
        start += length
    return out.view(np.uint64).ravel()


def ask(rows: list[tuple], parts: int, bits: int, seed: tuple) -> pa.RecordBatch:
    """A block's messages: to each part that counts some of its n-grams, and one with the block's texts.

    ``rows`` are (id, text, learned, scored), ``bits`` those of a phrase's key. The block's number
    comes from its n-grams, so that a task that runs again and gets other texts can't mix its
    messages with those of the first.
    """
    ids, texts, learned, scored = map(list, zip(*rows, strict=True))
    held = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.binary()), pa.array(scored)], ["doc_id", "text", "scored"])
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), held.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as stream:
        stream.write_batch(held)
    tokens, first = tokens_of(texts)
    grams = shorten(grams_of(tokens, first), bits)
    keys, _ = np.unique(grams, return_counts=True)  # without counts it hashes, which is ten times slower here
    own, n = np.unique(grams[:, np.repeat(learned, np.diff(first))], return_counts=True)
    counts = np.zeros(len(keys), np.uint64)
    counts[np.searchsorted(keys, own)] = n
    block = int.from_bytes(hashlib.blake2b(repr((seed, ids)).encode() + keys.tobytes(), digest_size=8).digest(), "little", signed=True)
    sent = [(i, block, i, pack(np.diff(keys[at], prepend=np.uint64(0))), pack(counts[at]), None)
            for i, at in enumerate(deal(keys, parts, bits)) if len(at)]
    return batch_of([*sent, (block % parts, block, len(sent), None, None, sink.getvalue().to_pybytes())])


def batch_of(messages: list[tuple]) -> pa.RecordBatch:
    """Messages as a batch."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*messages, strict=True), MESSAGE, strict=True)], schema=MESSAGE)


def answer(messages: pa.Table) -> pa.Table:
    """All messages to one part, with the corpus's counts in place of each block's keys and own counts."""
    rows = list(zip(*(messages.column(c).to_pylist() for c in MESSAGE.names), strict=True))
    asked = [r for r in rows if r[5] is None]
    if asked:
        keys = [np.cumsum(unpack(r[3]), dtype=np.uint64) for r in asked]
        _, same = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(same, np.concatenate([unpack(r[4]) for r in asked])).astype(np.uint64)[same]
        ends = np.cumsum([0, *map(len, keys)])
        asked = [(*r[:3], None, pack(counts[a:b]), None) for r, a, b in zip(asked, ends, ends[1:], strict=False)]
    return pa.Table.from_batches([batch_of(asked + [r for r in rows if r[5] is not None])])


class Automaton(NamedTuple):
    """States are numbers: those of the n-grams that they stand for, then ``root``, then the starts of texts.

    An arc's code is ``state * root + word``; codes are in order.
    """

    root: int
    codes: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    costs: np.ndarray  # of each state's failure arc
    shorter: np.ndarray  # where that leads


def build(place: np.ndarray, counts: np.ndarray, first: np.ndarray, alone: np.ndarray) -> Automaton:
    """The states and arcs that some texts can reach.

    ``place`` has, for each length, the number of the n-gram that ends at each word; ``counts``
    the corpus's count of each n-gram; ``alone`` each one's probability if it is a single word.
    """
    root = len(counts)
    kind = place.dtype
    starts = np.zeros(place.shape[1], bool)
    starts[first[:-1]] = True
    texts = counts[place[0][first[1] - 1]]  # each has one end
    chance = alone.copy()
    shorter = np.full(root + ORDER, root, kind)
    shorter[root + 1:] = np.arange(root, root + ORDER - 1)
    costs = np.zeros(root + ORDER)
    costs[root + 1:] = [np.log10(k / (texts + k)) for k in STRENGTHS]
    arcs = []
    for n in range(ORDER):
        somewhere = np.full(root, -1, kind)
        somewhere[place[n]] = np.arange(place.shape[1], dtype=kind)
        grams = np.flatnonzero((somewhere >= 0) & ((counts > 0) | (n == 0)))
        at = somewhere[grams]
        context = np.full(len(grams), root)
        if n:
            context = np.where(starts[at], root + n, place[n - 1][at - 1])
            of = np.where(starts[at], texts, counts[np.minimum(context, root - 1)])
            chance[grams] = (counts[grams] + STRENGTHS[n - 1] * chance[place[n - 1][at]]) / (of + STRENGTHS[n - 1])
        if n < ORDER - 1:
            shorter[grams] = place[n - 1][at] if n else root
            costs[grams] = np.log10(STRENGTHS[n] / (counts[grams] + STRENGTHS[n]))
        target = np.where(counts[grams] > 0, grams, root) if n < ORDER - 1 else place[n - 1][at]
        arcs.append([context.astype(np.int64) * root + place[0][at], np.log10(chance[grams]), target.astype(kind)])
    codes = np.concatenate([a.pop(0) for a in arcs])
    order = np.argsort(codes).astype(kind)
    codes.sort()
    weights = np.concatenate([a.pop(0) for a in arcs])[order]
    return Automaton(root, codes, weights, np.concatenate([a.pop(0) for a in arcs])[order], costs, shorter)


def traverse(automaton: Automaton, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each text's log10 probability: every word follows an arc, after failure arcs where its state has none.

    Texts are read side by side, long ones in runs. A state depends on the last words alone, so
    a run that starts within a text reads these first, without adding up.
    """
    root, codes, weights, targets, costs, shorter = automaton
    runs = -(-np.diff(first) // RUN)
    text = np.repeat(np.arange(len(runs)), runs)
    begin = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)) * RUN
    lead = np.where(begin > first[text], ORDER - 1, 0)
    size = np.minimum(begin + RUN, first[text + 1]) - begin + lead
    order = np.argsort(-size, kind="stable")
    text, begin, lead, size = text[order], (begin - lead)[order], lead[order], size[order]
    state = np.where(lead > 0, root, root + ORDER - 1)
    total = np.zeros(len(text))
    for step in range(size[0] if len(size) else 0):
        reading = np.searchsorted(-size, -step)  # the longest runs come first
        word = words[begin[:reading] + step]
        gained = np.zeros(reading)
        left = np.arange(reading)
        while len(left):
            code = state[left].astype(np.int64) * root + word[left]
            arc = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            there = codes[arc] == code
            found, arc, left = left[there], arc[there], left[~there]
            gained[found] += weights[arc]
            state[found] = targets[arc]
            gained[left] += costs[state[left]]
            state[left] = shorter[state[left]]
        total[:reading] += np.where(lead[:reading] <= step, gained, 0)
    return np.bincount(text, total, len(runs))


def score(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Every document's log10 probability by the automaton, and by single words.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of these, in
    ``training``), ``train_tokens``, ``base_score`` (words and end alone, each count raised by
    a half) and ``score``. ``docs`` and ``training`` need ``doc_id`` and ``text``; their other
    columns are ignored, and repeated rows count and are scored each. ``training`` may also be
    a condition on ``docs``; then each text is read only once. A null, empty or blank text is
    one end. Without training texts every word is as likely as any other.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text"]
    if isinstance(training, Column):
        rows = docs.select(*columns, F.coalesce(training, F.lit(False)).alias("learned"), F.lit(True).alias("scored"))
    else:
        rows = docs.select(*columns, F.lit(False).alias("learned"), F.lit(True).alias("scored")).unionAll(
            training.select(*columns, F.lit(True), F.lit(False)))
    tokens, distinct = count_words(rows.where("learned")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size_of_all = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size_of_all // BLOCK
    bits = min(62, SPARE_BITS + size_of_all.bit_length())

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, blocks = [], 0, 0
        task = TaskContext.get().partitionId()
        for batch in batches:
            ids, learned, scored = (batch.column(c).to_pylist() for c in ("doc_id", "learned", "scored"))
            for row in zip(ids, text_bytes(batch), learned, scored, strict=True):
                if held and size + len(row[1] or b"") >= BLOCK:
                    yield ask(held, parts, bits, (task, blocks))
                    held, size, blocks = [], 0, blocks + 1
                held.append(row)
                size += len(row[1] or b"") + 1
        if held:
            yield ask(held, parts, bits, (task, blocks))

    def answered(messages: pa.Table) -> pa.Table:
        rows = sorted(zip(*(messages.column(c).to_pylist() for c in ("part", "counts", "texts")), strict=True), key=lambda r: (r[2] is not None, r[0]))
        sent, _, texts = rows.pop()
        if texts is None or len(rows) != sent:
            raise RuntimeError("a block's messages are incomplete: its texts changed while they were read")
        held = pa.ipc.open_stream(texts).read_next_batch()
        found, first = tokens_of(text_bytes(held))
        keys, place = np.unique(shorten(grams_of(found, first), bits), return_inverse=True)
        place = place.reshape(ORDER, -1).astype(np.int32 if place.size < 2**31 - ORDER else np.int64)
        counts = np.empty(len(keys), np.int64)
        counts[np.concatenate(deal(keys, parts, bits))] = np.concatenate([unpack(r[1]) for r in rows])
        del found, keys, rows
        alone = (counts + 0.5) / (tokens + 0.5 * (distinct + 1))
        sums = lambda x: np.add.reduceat(x, first[:-1])
        out = [held.column("doc_id"), np.diff(first), sums((counts[place[0]] > 0).astype(np.int64)), sums(np.log10(alone[place[0]])),
               traverse(build(place, counts, first, alone), place[0], first)]
        return pa.Table.from_arrays([pa.array(x) for x in out], ["doc_id", "n_tokens", "n_known", "base_score", "score"]).filter(held.column("scored"))

    messages = rows.mapInArrow(asked, MESSAGE_DDL).groupBy("place").applyInArrow(answer, MESSAGE_DDL)
    return messages.groupBy("block").applyInArrow(answered, SCORES_DDL).select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
