"""SimHash and vector near-duplicates against all pairs, and components against a walk."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tapeworks.llm import embeddings, simhash
from tapeworks.llm.components import connected_components


def components(nodes, near):
    """Smallest reachable node of each, by checking all pairs."""
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(-5, 300), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)} | {-5: -5, 300: -5}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2])
def test_near_fingerprints_find_all_components(spark, max_bits):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(60)}
    crowd = draw.getrandbits(64)
    for _ in range(150):  # near copies of one text, more than a bucket compares in pairs
        prints.add(crowd ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    prints |= {p ^ (1 << draw.randrange(64)) for p in list(prints)[:40]}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.near_fingerprints(spark.createDataFrame([(s,) for s in signed], "bits long"), max_bits)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = components(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits)
    assert {s: got.get(s, s) for s in signed} == want


def test_fingerprint_counts_every_shingle():
    words = b"a b c a b c a b d".split()
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(7)]
    assert simhash.fingerprint(b"A b  c\ta b c a b d") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 7)
    assert simhash.fingerprint(b"one two") == xxh64_intdigest(b"one two", 42)


def test_odd_documents(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[0] == group[1] == group[2] == 0 and group[4] == group[5] == 4 and group[6] == 6
    kept = simhash.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect()) == [(False, i) for i in (0, 3, 4, 6, 7, 8)] + [(True, None)]
    assert simhash.near_duplicates(no_docs).count() == 0 == simhash.keep_one(no_docs).count()


def test_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((120, 16))
    near = np.concatenate([base, base[:40] + draw.standard_normal((40, 16)) * 0.25, base[:1] + draw.standard_normal((60, 16)) * 0.2, base[5:9]])
    rows = [(i, v.tolist()) for i, v in enumerate(near.astype(np.float32))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], [], [float("inf")] + [1.0] * 15]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in embeddings.near_duplicates(table).collect()}
    x = embeddings.unit(near.astype(np.float32).astype(float))
    linked = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    want = components(range(len(x)), lambda a, b: linked[a, b])
    assert [got[i]["n_links"] for i in range(len(x))] == linked.sum(1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == [want[i] for i in range(len(x))]
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))
    assert embeddings.near_duplicates(table.where("vec_id >= 1000 and vec_id < 1003")).count() == 3


def test_vectors_search_enough_lists():
    draw = np.random.default_rng(1)
    x = embeddings.unit(draw.standard_normal((6000, 32)))
    index = embeddings.fit(x, 15)
    aside = embeddings.unit(draw.standard_normal((3000, 32)))
    moved = embeddings.unit(x[:3000] + 0.46 * aside)
    near = (moved * x[:3000]).sum(1) >= 0.9
    own = embeddings._apart(x[:3000], index.centres).argmin(1)
    searched = np.argsort(embeddings._apart(moved, index.centres), 1)[:, :index.probes]
    assert near.sum() > 500 and (searched == own[:, None]).any(1)[near].mean() > 0.95


def test_vectors_of_each_length_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LIST_SIZE", 100)
    draw = np.random.default_rng(4)
    rows, want = [], {}
    for length, count in ((24, 1500), (10, 700), (3, 2)):
        x = draw.standard_normal((count, length))
        x = np.concatenate([x, x[:count // 2] + draw.standard_normal((count // 2, length)) * 0.3, x[:1]])
        linked = embeddings.unit(x) @ embeddings.unit(x).T >= 0.9
        want |= {len(rows) + i: int(n) - 1 for i, n in enumerate(linked.sum(1))}
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in embeddings.near_duplicates(table).collect()}
    assert got.keys() == want.keys() and all(got[i] <= want[i] for i in want)
    assert sum(got.values()) >= 0.99 * sum(want.values()) > 1000
    assert got[len(rows) - 1] == want[len(rows) - 1] >= 1  # a copy, of the rarest length
