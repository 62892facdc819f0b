"""Hard negatives against brute force, and the split tree's promise to miss nothing."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeworks.llm import negatives, split_tree

SCHEMA = "vec_id long, label int, embedding array<double>, score int, leaf int"


def brute(rows, positives=5, count=10):
    known = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            whole = [float(np.floor(256 * x)) for x in vector]
            known[i] = min(known.get(i, (label, whole)), (label, whole))
    score = lambda a, b: int(sum(x * y for x, y in zip(known[a][1], known[b][1])))
    out = []
    for a in (i for i in known if i % 100 == 0):
        ranked = sorted((i for i in known if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in ranked if known[i][0] == known[a][0]][:positives]:
            s = score(a, p)
            hard = [i for i in ranked if known[i][0] != known[a][0] and 30 * s <= 100 * score(a, i) <= 90 * s][:count]
            out += [(a, p, k, i, s, score(a, i)) for k, i in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf_rows", [40, 2000])
def test_equals_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(negatives, "BLOCK_VALUES", 6 * 100)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 6))
    vectors = (centres[draw.integers(0, 12, 900)] + draw.standard_normal((900, 6)) * 0.2).tolist()
    vectors[300:600] = [vectors[0]] * 300  # many copies of one vector
    rows = [(i, int(draw.integers(3)), v, 1, 2) for i, v in enumerate(vectors)]
    rows += [(1000, None, vectors[1], 1, 2), (1100, 1, None, 1, 2), (1200, 1, [0.1, None], 1, 2), (1300, 1, [float("nan")], 1, 2), (None, 1, vectors[2], 1, 2),
             (1400, 1, [], 1, 2), (1500, 2, [0.5, -0.25], 1, 2), (1600, 2, [0.0] * 6, 1, 2), (100, 0, vectors[100], 1, 2), rows[200]]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 100 == 0)
    want = brute(rows)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_small_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, F.col("id") % 100 == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0], 1, 1), (1, 2, [0.5], 1, 1)], SCHEMA)
    assert negatives.hard_negatives(alone, F.col("id") == 0).count() == 0


def test_rings_miss_nothing_and_rule_out_subtrees():
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((20, 5))[draw.integers(0, 20, 3000)] * 4 + draw.standard_normal((3000, 5)) * 0.1
    nodes = split_tree.build(vectors[:1000], 3000, 50)
    leaves, ranges = split_tree.descend(nodes, vectors)
    for number, (near, far) in ranges.items():
        nodes[number].near[:], nodes[number].far[:] = near, far
    queries = vectors[:40]
    apart = split_tree.distances(queries, vectors)
    near, far = np.full((40, 1), 1.0), np.full((40, 1), 4.0)
    looked = {(leaf, q) for leaf, some in split_tree.reachable(nodes, queries, near, far, np.full(40, 1e-6)) for q in some.tolist()}
    inside = (apart >= 1) & (apart <= 4)
    assert {(leaves[v], q) for q, v in zip(*np.nonzero(inside), strict=True)} <= looked
    assert len(looked) < 0.6 * 40 * len(set(leaves.tolist()))
