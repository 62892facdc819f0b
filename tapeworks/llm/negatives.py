"""Hard negatives: rows of another label that look nearly as much like an anchor as its positives.

Scores are inner products. With one more dimension that makes all rows equally long, a range of
scores is a ring of distances around the anchor, so a :mod:`tapeworks.llm.split_tree` can rule out
whole subtrees. What is left is compared exactly, leaf by leaf.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.split_tree import Node, build, descend, reachable
from tapeworks.session import scratch_path

#: Vectors that the tree is fitted on, about, and how many numbers they may have in total.
FIT_ROWS = 20_000
FIT_VALUES = 4_000_000
#: Rows that a leaf should hold.
LEAF_ROWS = 2000
#: Numbers that a block of a leaf holds, about; larger leaves have several blocks.
BLOCK_VALUES = 1 << 17
#: Anchors that are compared with a block at once.
ANCHORS = 256
#: No score is beyond this.
LIMIT = 1 << 60

WINDOWS = "array<struct<key: bigint, low: bigint, high: bigint>>"
ANCHOR = f"id: bigint, label: bigint, leaf: int, vector: array<double>, windows: {WINDOWS}"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that take part, components as whole numbers."""
    fine = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    kept = rows.where(fine).select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("r"))
    return kept.groupBy("id").agg(F.min("r").alias("r")).select("id", "r.label", "r.vector")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors with one more component that makes their squared length ``square``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(square - (vectors * vectors).sum(1), 0))])


def _with_ranges(nodes: list[Node], rows: DataFrame, square: float) -> list[Node]:
    """The tree with the ranges that all rows take up; their number depends on the tree alone."""
    if not nodes:
        return nodes
    sent = rows.sparkSession.sparkContext.broadcast(nodes)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole: dict = {}
        for batch in batches:
            for number, (near, far) in descend(sent.value, _lifted(_matrix(batch.column("vector")), square))[1].items():
                old = whole.get(number, (near, far))
                whole[number] = np.minimum(old[0], near), np.maximum(old[1], far)
        for number, (near, far) in whole.items():
            i, j = (x.ravel() for x in np.indices(near.shape))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(near.size, number), i, j, near.ravel(), far.ravel())], ["node", "i", "j", "near", "far"])

    found = rows.select("vector").mapInArrow(spans, "node long, i long, j long, near double, far double")
    for r in found.groupBy("node", "i", "j").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
        nodes[r["node"]].near[r["i"], r["j"]], nodes[r["node"]].far[r["i"], r["j"]] = r["near"], r["far"]
    return nodes


class Index:
    """Rows dealt out to the leaves of a tree, ready to be searched again and again."""

    def __init__(self, rows: DataFrame):
        """``rows`` has ``id`` (distinct), ``label`` and ``vector``."""
        spark = rows.sparkSession
        path = scratch_path(spark, "vectors")
        rows.write.parquet(path)
        rows = spark.read.schema(rows.schema).parquet(path)
        square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
        self.size, width, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        width, self.square = max(width or 0, 1), float(longest or 0)
        rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
        share = min(FIT_ROWS, FIT_VALUES // width) / max(self.size, 1)
        some = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("id").select("vector").toArrow()
        sample = _matrix(some.column(0).combine_chunks()) if len(some) else np.zeros((0, width))
        nodes = _with_ranges(build(_lifted(sample, self.square), self.size, LEAF_ROWS), rows, self.square)
        self.tree = spark.sparkContext.broadcast(nodes)
        tree, length = self.tree, self.square

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = descend(tree.value, _lifted(_matrix(batch.column("vector")), length))[0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves.astype(np.int32))], ["id", "label", "vector", "leaf"])

        path = scratch_path(spark, "leaves")
        rows.select("id", "label", "vector").mapInArrow(placed, "id long, label long, vector array<double>, leaf int").write.parquet(path)
        self.rows = spark.read.parquet(path)
        most = max(1, BLOCK_VALUES // width)
        # one row for each leaf, and a leaf needs some sampled vectors
        self.blocks = F.broadcast(self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks")))
        self.tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * 2)
        block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
        self.items = self.rows.join(self.blocks, "leaf").select("leaf", block.alias("block"), F.struct("id", "label", "vector").alias("row")).repartition(
            self.tasks, "leaf", "block").groupBy("leaf", "block").agg(F.collect_list("row").alias("rows"))

    def search(self, anchors: DataFrame, same: bool, count: int) -> DataFrame:
        """The best ``count`` rows in each window of each anchor: ``anchor``, ``key``, ``id``, ``score``, ``rank``.

        ``anchors`` are rows of the index with ``windows``: a key, the lowest and the highest score
        that count. Rows have the anchor's label if ``same``, else another, and are never the
        anchor itself. The anchor's own leaf comes first; what is found there narrows the windows
        for all other leaves.
        """
        first = self._compare(anchors, same, count, own=True)
        path = scratch_path(anchors.sparkSession, "nearby")
        self._best(first, count).write.parquet(path)
        first = anchors.sparkSession.read.parquet(path)
        last = first.where(F.col("rank") == count).groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("key", "score"))).alias("reached"))
        raised = F.transform("windows", lambda w: F.struct(w["key"].alias("key"), F.greatest(w["low"], F.element_at("reached", w["key"])).alias("low"), w["high"].alias("high")))
        narrowed = anchors.join(last.withColumnRenamed("anchor", "id"), "id", "left").withColumn("windows", raised).drop("reached")
        return self._best(first.drop("rank").unionByName(self._compare(narrowed, same, count, own=False)), count)

    @staticmethod
    def _best(found: DataFrame, count: int) -> DataFrame:
        order = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def _compare(self, anchors: DataFrame, same: bool, count: int, own: bool) -> DataFrame:
        tree, square = self.tree, self.square

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Anchors packed for each leaf that they must look at."""
            for batch in batches:
                held = pa.StructArray.from_arrays(batch.columns, names=batch.schema.names)
                leaf = batch.column("leaf").to_numpy()
                if own:
                    visits = [(i, np.flatnonzero(leaf == i)) for i in np.unique(leaf)]
                else:
                    visits = _visits(tree.value, batch, square)
                for i, rows in visits:
                    rows = rows if own else rows[leaf[rows] != i]
                    for part in np.split(rows, range(ANCHORS, len(rows), ANCHORS)):
                        if len(part):
                            packed = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), held.take(pa.array(part)))
                            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), packed], ["leaf", "anchors"])

        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield best_in_block(batch.column("anchors")[row].values, batch.column("rows")[row].values, same, count)

        visits = anchors.select("id", "label", "leaf", "vector", "windows").mapInArrow(sent, f"leaf int, anchors array<struct<{ANCHOR}>>")
        each = visits.join(self.blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
        pairs = each.repartition(self.tasks, "leaf", "block").join(self.items, ["leaf", "block"]).select("anchors", "rows")
        return pairs.mapInArrow(compared, "anchor long, key long, id long, score long")


def _visits(nodes: list[Node], batch: pa.RecordBatch, square: float) -> list[tuple[int, np.ndarray]]:
    """The leaves to look at, with the anchors of the batch that must."""
    vectors, windows = _matrix(batch.column("vector")), batch.column("windows")
    counts = np.diff(windows.offsets.to_numpy())
    row, place = np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    low, high = np.full((len(counts), max(counts.max(initial=0), 1)), 1.0), np.zeros((len(counts), max(counts.max(initial=0), 1)))
    low[row, place], high[row, place] = (windows.flatten().field(c).to_numpy() for c in ("low", "high"))
    reach = ((vectors * vectors).sum(1) + square)[:, None]
    near, far = np.sqrt(np.maximum(reach - 2 * high, 0)), np.sqrt(np.maximum(reach - 2 * low, 0))
    far[low > high] = -1  # nothing to look for
    return reachable(nodes, np.column_stack([vectors, np.zeros(len(vectors))]), near, far, 1e-5 * (1 + np.sqrt(reach[:, 0])))


def best_in_block(anchors: pa.StructArray, items: pa.StructArray, same: bool, count: int) -> pa.RecordBatch:
    """The best rows of one block for each window of each anchor, by exact scores."""
    ids, labels = items.field("id").to_numpy(), items.field("label").to_numpy()
    order = np.argsort(ids)
    ids, labels, vectors = ids[order], labels[order], _matrix(items.field("vector"))[order]
    scores = _matrix(anchors.field("vector")) @ vectors.T
    ranked = np.argsort(-scores, axis=1, kind="stable")  # ties by number
    out = []
    for i, (anchor, label, windows) in enumerate(zip(anchors.field("id").to_pylist(), anchors.field("label").to_pylist(), anchors.field("windows").to_pylist(), strict=True)):
        rows = ranked[i][((labels[ranked[i]] == label) == same) & (ids[ranked[i]] != anchor)]
        falling = -scores[i, rows]
        for w in windows:
            start = np.searchsorted(falling, -w["high"], side="left")
            some = rows[start:min(start + count, np.searchsorted(falling, -w["low"], side="right"))]
            out.append((np.full(len(some), anchor), np.full(len(some), w["key"]), ids[some], scores[i, some].astype(np.int64)))
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 4
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["anchor", "key", "id", "score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; anchors are the rows where ``is_anchor``, a
    condition on ``id``, holds. Components count in steps of 1 / ``scale``, so that scores are whole
    numbers and ties are ties; they must stay below 2**53. An anchor's positives are the
    ``positives`` best rows of its label. Each has up to ``negatives`` rows of other labels whose
    scores lie within the ``window``, in percent of the positive's score, best first; ties go to
    the smaller number. An anchor without positives, and a positive without such rows, have none.

    Rows with a null number, label or vector, or with null or non-finite components, take no
    part. Of rows with the same number the least label and vector count. Shorter vectors count
    as if zeros followed. Other columns are ignored; an empty table gives an empty one.
    """
    index = Index(whole_vectors(vectors, scale))
    anchors = index.rows.where(is_anchor)
    anything = F.array(F.struct(F.col("id").alias("key"), F.lit(-LIMIT).alias("low"), F.lit(LIMIT).alias("high")))
    path = scratch_path(vectors.sparkSession, "positives")
    index.search(anchors.withColumn("windows", anything), True, positives).select(
        F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(path)
    best = vectors.sparkSession.read.parquet(path)
    least, most = window
    score, down = F.col("positive_score"), lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("key"), (-down(-score * least)).alias("low"), down(score * most).alias("high"))).alias("windows"))
    found = index.search(anchors.join(windows, "id"), False, negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("key").alias("positive_id"), F.col("rank").cast("int"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        best, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
