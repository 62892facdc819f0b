"""Boundary sets against sorted arrays, and rearranged texts against a plain statement of them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tapeworks.llm import boundaries, infilling


@pytest.mark.parametrize(("members", "kind"), [
    (range(0, 60_000, 50), boundaries.ArrayContainer),
    ([*range(100, 9000), *range(20_000, 60_000), 65_535], boundaries.RunContainer),
    (range(0, 65_536, 3), boundaries.BitmapContainer),
])
def test_containers_select_every_member(members, kind):
    members = np.array(members)
    held = boundaries.container(members)
    assert type(held) is kind
    assert (held.select(np.arange(len(members))) == members).all()


def test_sets_over_many_containers():
    draw = np.random.default_rng(2)
    dense = np.flatnonzero(draw.random(300_000) < 0.4)
    positions = np.unique(np.concatenate([[0], dense, 400_000 + np.arange(70_000), draw.integers(10**6, 10**8, 500)]))
    ranks = draw.integers(0, len(positions), 5000)
    assert (boundaries.BoundarySet(positions).select(ranks) == positions[ranks]).all()
    assert len(boundaries.BoundarySet(positions).select(np.zeros(0, int))) == 0


def plain(doc_id, text, share=100):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(lines), "plain", None, None, text
    whole = f"<S>{s}<P>{p}<M>{m}" if h[3] % 100 < 50 else f"<P>{p}<S>{s}<M>{m}"
    return len(lines), "spm" if h[3] % 100 < 50 else "psm", len(p), len(m), whole


@pytest.mark.parametrize("share", [100, 40])
def test_texts_are_rearranged_and_restored(spark, share):
    draw = random.Random(4)
    texts = ["", "\n", "a<P>b", "<<S", "x<\n<\n>P>", "é漢\n" * 9, "\n" * 200_000, "long line " * 50_000, "\r\n\x00\n"]
    texts += ["".join(draw.choices("ab<>PS \né漢", k=draw.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = infilling.transform(docs, share=share).withColumn("back", infilling.restored()).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r)[1:6] == plain(r["doc_id"], texts[r["doc_id"]], share) and r["back"] == texts[r["doc_id"]]


def test_odd_tables(spark, odd_docs, no_docs):
    got = infilling.transform(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert [(r["n"], r["form"], r["output"]) for r in got if r["doc_id"] == 0] == [(0, "plain", "")]
    assert infilling.transform(no_docs).count() == 0
