"""Near-duplicate vectors by product quantisation.

Vectors are kept in lists around coarse centres. What is left of each is coded by its nearest
entry in a codebook for every few dimensions, so that its distance to a query is a sum of
table entries. Only vectors that may be near enough by these are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.components import connected_components
from tapeworks.session import checkpoint_root

COSINE = 0.9
#: Vectors that centres and codebooks are fitted on.
FIT_VECTORS = 20_000
#: Vectors of a list, on average, and at most so many lists.
LIST_SIZE = 2000
MOST_LISTS = 4096
#: Parts that a vector is cut into, and entries in each part's codebook.
PARTS = 8
ENTRIES = 64
#: Share of vectors at the least cosine whose list must be among those searched.
RECALL = 0.998
#: Vectors that are compared at once.
BLOCK = 2048


class Index(NamedTuple):
    centres: np.ndarray
    books: np.ndarray  # part, entry, dimension
    probes: int


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all pairs."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def centres_of(vectors: np.ndarray, count: int, draw: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """``count`` centres by k-means."""
    centres = vectors[draw.choice(len(vectors), count, replace=len(vectors) < count)]
    for _ in range(rounds):
        near = np.concatenate([_apart(v, centres).argmin(1) for v in np.array_split(vectors, len(vectors) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, near, vectors)
        n = np.bincount(near, minlength=count)[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def cut(vectors: np.ndarray) -> np.ndarray:
    """Vectors in ``PARTS`` parts of equal length, with zeros at the end if need be."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % PARTS)))
    return padded.reshape(len(vectors), PARTS, -1)


def fit(vectors: np.ndarray, lists: int, cosine: float = COSINE, seed: int = 0) -> Index:
    """Centres, codebooks, and how many lists to search.

    To find that number, vectors are moved at random until their cosine is the least that
    counts; enough of their old lists must be among the nearest ones.
    """
    draw = np.random.default_rng(seed)
    centres = centres_of(vectors, lists, draw)
    near = np.concatenate([_apart(v, centres).argmin(1) for v in np.array_split(vectors, len(vectors) // 4096 + 1)])
    rest = cut(vectors - centres[near])
    books = np.stack([centres_of(rest[:, p], ENTRIES, draw, 5) for p in range(PARTS)])
    some = draw.choice(len(vectors), min(len(vectors), 4000), replace=False)
    aside = draw.standard_normal((len(some), vectors.shape[1]))
    aside = unit(aside - (aside * vectors[some]).sum(1, keepdims=True) * vectors[some] + 1e-12)
    moved = cosine * vectors[some] + np.sqrt(1 - cosine**2) * aside
    apart = _apart(moved, centres)
    ranks = (apart < apart[np.arange(len(some)), near[some]][:, None]).sum(1)
    return Index(centres, books, min(lists, int(np.quantile(ranks, RECALL)) + 2))


def _encode(rest: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, and how far the entries together are from the vector."""
    codes = np.stack([_apart(rest[:, p], books[p]).argmin(1) for p in range(PARTS)], 1)
    return codes, np.sqrt(((rest - books[np.arange(PARTS), codes]) ** 2).sum((1, 2)))


def links(queries: np.ndarray, items: np.ndarray, centre: np.ndarray, books: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, item) with at least this cosine; items are of the list of ``centre``."""
    codes, off = _encode(cut(items - centre), books)
    rest = cut(queries - centre)
    tables = np.stack([_apart(rest[:, p], books[p]) for p in range(PARTS)], 1)
    apart = np.zeros((len(queries), len(items)))
    for p in range(PARTS):
        apart += tables[:, p][:, codes[:, p]]
    # a vector is no further from its code than ``off``, so nothing near enough is left out
    q, i = np.nonzero(np.sqrt(apart) <= np.sqrt(2 - 2 * cosine) + off + 1e-9)
    near = np.concatenate([np.zeros(0, bool), *((queries[a] * items[b]).sum(1) >= cosine for a, b in zip(
        np.array_split(q, len(q) // 100_000 + 1), np.array_split(i, len(q) // 100_000 + 1), strict=True))])
    return q[near], i[near]


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Two vectors of equal length are linked if their cosine, in double precision, is ``cosine`` or
    more; ``n_links`` counts the others that one is linked with, ``component_id`` is the smallest
    ``vec_id`` reachable over links, and the vector that has it is ``kept``. Vectors that are
    null, zero, or hold null or non-finite values have no links. Each length is searched by
    itself, with an index of its own. An empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    kind = np.float32 if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else np.float64
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    fine = F.expr("exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = vectors.where(fine)
    lengths = [r["d"] for r in usable.select(F.size("embedding").alias("d")).distinct().orderBy("d").collect()]
    if not lengths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    known = reduce(DataFrame.unionAll, [_search(usable.where(F.size("embedding") == d), cosine, kind) for d in lengths])
    named = vectors.join(known, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _search(vectors: DataFrame, cosine: float, kind: type) -> DataFrame:
    """``embedding``, ``n_links`` and ``component_id`` of all different vectors; they have one length.

    Equal vectors are searched for once. Within a group of near copies each task hands on one
    link for each vector, not all pairs.
    """
    spark = vectors.sparkSession
    classes = vectors.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    count = classes.count()
    rows = classes.orderBy(F.xxhash64("embedding"), "id").limit(FIT_VECTORS).select("embedding").toArrow().column(0).combine_chunks()
    sample = unit(rows.values.to_numpy().reshape(len(rows), -1))
    index = spark.sparkContext.broadcast(fit(sample, max(1, min(MOST_LISTS, count // LIST_SIZE)), cosine))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once in its own list, and as a query in all lists to search."""
        centres, probes = index.value.centres, index.value.probes
        for batch in batches:
            ids, copies = (batch.column(c).to_numpy() for c in ("id", "copies"))
            x = batch.column("embedding").flatten().to_numpy().reshape(len(ids), -1)
            near = np.argsort(_apart(unit(x), centres), axis=1)[:, :probes]
            which = np.concatenate([np.arange(len(ids)), np.repeat(np.arange(len(ids)), near.shape[1])])
            lists = np.concatenate([near[:, 0], near.ravel()])
            query = np.arange(len(which)) >= len(ids)
            for part in np.array_split(np.arange(len(which)), len(which) // 20_000 + 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists[part].astype(np.int32)), pa.array(query[part]), pa.array(ids[which[part]]), pa.array(copies[which[part]]),
                     pa.array([v.tobytes() for v in x[which[part]].astype(kind)], pa.binary())], ["list", "query", "id", "copies", "vector"])

    placed = classes.mapInArrow(listed, "list int, query boolean, id long, copies long, vector binary").checkpoint()
    sizes = placed.groupBy("list", "query").count()
    blocks = placed.join(F.broadcast(sizes), ["list", "query"]).groupBy(
        "list", "query", F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / BLOCK)).alias("block")).agg(
        F.collect_list(F.struct("id", "copies", "vector")).alias("rows"))
    pairs = blocks.where("query").select("list", F.col("rows").alias("queries")).join(blocks.where("!query").select("list", F.col("rows").alias("items")), "list")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = []
                for name in ("queries", "items"):
                    held = batch.column(name)[row].values
                    sides.append((held.field("id").to_numpy(), held.field("copies").to_numpy(), unit(np.frombuffer(b"".join(held.field("vector").to_pylist()), kind).astype(float).reshape(len(held), -1))))
                (ids, _, x), (others, copies, y) = sides
                q, i = links(x, y, index.value.centres[batch.column("list")[row].as_py()], index.value.books, cosine)
                other = ids[q] != others[i]
                q, i = q[other], i[other]
                counts = np.bincount(q, copies[i], len(ids)).astype(np.int64)
                nodes, place = np.unique(np.concatenate([ids[q], others[i]]), return_inverse=True)
                a, b = np.split(place, 2)
                root = np.arange(len(nodes))
                while (root[a] != root[b]).any():  # the smallest linked number spreads over the block
                    least = np.minimum(root[a], root[b])
                    np.minimum.at(root, a, least)
                    np.minimum.at(root, b, least)
                found = np.flatnonzero(counts)
                zero = np.zeros(len(nodes), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (
                    (ids[found], nodes), (counts[found], zero), (ids[found], nodes[root]))], ["id", "n", "root"])

    found = pairs.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(searched, "id long, n long, root long").checkpoint()
    roots = connected_components(found.where("id != root").select("id", "root"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    return classes.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
