"""Resharding against the fewest possible bytes, and archives by round trips."""

from __future__ import annotations

import itertools
import random

import numpy as np

from tapeworks.llm import sharding, warc


def test_cheapest_flow_equals_trying_all():
    draw = random.Random(3)
    for _ in range(20):
        supplies = [draw.randrange(4) for _ in range(3)]
        capacities = [draw.randrange(1, 4) for _ in range(3)]
        if sum(supplies) > sum(capacities):
            continue
        costs = np.array([[draw.randrange(5) for _ in range(3)] for _ in range(3)], float)
        units = [i for i, s in enumerate(supplies) for _ in range(s)]
        best = min(sum(costs[u, c] for u, c in zip(units, way, strict=True)) for way in itertools.product(range(3), repeat=len(units))
                   if all(way.count(j) <= capacities[j] for j in range(3)))
        flow = sharding.cheapest_flow(supplies, capacities, costs)
        assert flow.sum(1).tolist() == supplies and (flow.sum(0) <= capacities).all() and (flow * costs).sum() == best


def test_new_shards_are_even_and_little_moves(spark, tmp_path):
    draw = random.Random(1)
    rows = [(i, "x" * draw.randrange(5, 200), min(draw.randrange(6), draw.randrange(6))) for i in range(3000)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    stored = sharding.rewrite(spark, sharding.reshard(docs, 8), str(tmp_path / "out"))
    got = stored.collect()
    assert sorted((r["doc_id"], r["text"]) for r in got if r["text"]) == sorted((i, t) for i, t, _ in rows if t) and len(got) == len(rows)
    sizes, old = np.zeros(8), np.zeros(8)
    for r in got:
        sizes[r["shard"]] += len(r["text"] or "") + 1
        old[r["old_shard"]] += (len(r["text"] or "") + 1) * (r["old_shard"] >= 0)
    assert sizes.max() - sizes.min() <= 0.01 * sizes.mean()
    moved = sum(len(r["text"] or "") + 1 for r in got if r["shard"] != r["old_shard"])
    assert moved <= np.maximum(old - sizes.mean(), 0).sum() + 0.02 * sizes.sum()


def test_shards_that_stay_are_returned(spark, no_docs, tmp_path):
    rows = [(i, "x" * 50, i % 2) for i in range(400)]
    even = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    one_block = sharding.reshard(even, 2, blocks=1)  # nothing can move
    got = sharding.rewrite(spark, one_block, str(tmp_path / "even")).select("doc_id", "text", "shard").collect()
    assert sorted(map(tuple, got)) == rows
    uneven = spark.createDataFrame([*rows, *((i, "x" * 50, 2) for i in range(400, 500)), *((i, "x" * 50, 3) for i in range(500, 800))],
                                   "doc_id long, text string, shard int").selectExpr("*", "if(doc_id >= 400, 2, shard) new_shard", "0 block")
    got = sharding.rewrite(spark, uneven, str(tmp_path / "part")).select("doc_id", "shard", "old_shard").collect()
    assert sorted(map(tuple, got)) == [(i, i % 2 if i < 400 else 2, i % 2 if i < 400 else 2 + (i >= 500)) for i in range(800)]
    none = sharding.reshard(no_docs.selectExpr("doc_id", "text", "0 shard"), 8)
    assert sharding.rewrite(spark, none, str(tmp_path / "none")).count() == 0


def test_pages_come_back(spark, tmp_path):
    # Invented pages; long ones take several segments, and bodies hold what looks like framing.
    html = [None, "", "<p>a</p>", "<p>a</p>", "é" * 40_000 + "\r\n\r\n0\r\n\r\nWARC/1.1\r\n", "x" * 200_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", h, 1) for i, h in enumerate(html)] + [(6, None, "<p>a</p>", 2), (None, None, "z", 1)],
                                  "page_id long, url string, html string, digest int")
    warc.write(spark, pages, str(tmp_path / "a"))
    got = {r["id"]: r for r in warc.read(spark, str(tmp_path / "a")).collect()}
    assert len(got) == 7
    for i, h in enumerate(html):
        r, last = got[f"<urn:page:{i}>"], max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert r["digest"] == "sha1:" + warc.digest((h or "").encode())
        if i == last:
            assert r["type"] == "response" and bytes(r["payload"]).decode() == (h or "")
        else:
            assert r["type"] == "revisit" and r["refers_to"] == f"<urn:page:{last}>"
    warc.write(spark, pages.limit(0), str(tmp_path / "none"))
    assert warc.read(spark, str(tmp_path / "none")).count() == 0


def test_broken_framing_gives_null():
    assert warc.unchunked(warc.chunked(b"abc" * 9999)) == b"abc" * 9999
    assert warc.unchunked(b"5\r\nabc") is None and warc.unchunked(b"zz\r\n") is None
    parts = list(warc.records_of(1, "u", b"x" * 100_000, None))
    assert [r["segment"] for r in warc.parse(b"".join(p + b"\r\n\r\n" for p in parts))] == list(range(1, len(parts) + 1))
