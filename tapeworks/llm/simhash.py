"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapeworks.llm.components import connected_components
from tapeworks.llm.words import text_bytes
from tapeworks.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints in a bucket beyond which their neighbours are indexed instead of their pairs.
CROWD = 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 bits that are set in over half of the hashes of a text's word shingles.

    A-Z count as a-z. A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*parts, strict=False)), repeat(HASH_SEED)), "<u8")
    total = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


def _signed(x: int) -> int:
    return x - 2**64 if x >> 63 else x


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at ``max_bits`` (1 or 2) or fewer bits.

    The 64 bits are cut into ``max_bits // 2 + 1`` segments, so that two near fingerprints
    differ by at most one bit in one segment. Each fingerprint is indexed under every
    segment with one bit left out; those that share a key are compared in full. Where more
    than ``CROWD`` share one, as in large groups of near copies, comparing all pairs would
    grow with the square of the group. There each fingerprint is listed under itself and
    its 64 one-bit changes: two are within two bits exactly if they share one of these, at
    most 65 can, and linking all of them to the first is enough.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    width = 64 // (max_bits // 2 + 1)
    segment = [((1 << width) - 1) << (i // width * width) for i in range(64)]
    masks = F.array(*[F.lit(_signed(segment[i] & ~(1 << i))).cast("long") for i in range(64)])
    whole = F.array(*[F.lit(_signed(segment[i])).cast("long") for i in range(64)])
    keyed = distinct.select("bits", F.posexplode(F.transform(masks, lambda m: F.col("bits").bitwiseAND(m))).alias("left_out", "rest"))
    order = Window.partitionBy("left_out", "rest").orderBy("bits")
    buckets = keyed.select(
        "bits", "left_out",
        F.count("*").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
        F.collect_list("bits").over(order.rowsBetween(-CROWD, -1)).alias("before")).where("n > 1")

    def near(other):
        apart = F.col("bits").bitwiseXOR(other)
        within = apart.bitwiseAND(F.element_at(whole, F.col("left_out") + 1))
        # a pair with equal segments meets under each of its bits: it counts under the first
        return (F.bit_count(apart) <= max_bits) & ((within != 0) | (F.col("left_out") % width == 0))

    pairs = buckets.where(F.col("n") <= CROWD + 1).select(F.col("bits").alias("a"), F.explode(F.filter("before", near)).alias("b"))
    if max_bits == 1:
        return pairs  # no more than two share a key
    changes = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)).cast("long") for i in range(64)])
    crowded = buckets.where(F.col("n") > CROWD + 1).select("bits").distinct()
    changed = crowded.select("bits", F.explode(F.transform(changes, lambda c: F.col("bits").bitwiseXOR(c))).alias("shared"))
    first = changed.select(F.col("bits").alias("a"), F.min("bits").over(Window.partitionBy("shared")).alias("b"))
    return pairs.union(first.where("a != b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ by ``max_bits`` or fewer bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Equal fingerprints
    are one node, so copies cost one row each. Null, empty and blank texts share the
    fingerprint 0. Rows with a null ``doc_id`` are linked too, but never name a component
    unless it has no other rows (then it is null). Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, shingle_words).checkpoint()
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_fingerprints(distinct.select("bits"), max_bits))
    classes = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("root"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "root").select("bits", "component_id")
    return found.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each component, the row of the smallest ``doc_id``.

    If that ``doc_id`` repeats, one of its rows stays. Rows with a null ``doc_id`` stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.where("doc_id = component_id").groupBy("doc_id").agg((F.count("*") > 1).alias("_repeated"))
    rows = docs.join(kept, "doc_id")
    once = rows.where("!_repeated").union(rows.where("_repeated").dropDuplicates(["doc_id"])).drop("_repeated")
    return once.select(*docs.columns).union(docs.where("doc_id is null"))
