"""The trained models: gradients, held-out accuracy on invented texts, and exact counts."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np

from tapeworks.llm import language_model, quality, toxicity

DRAW = random.Random(1)
WORDS = ["".join(DRAW.choices("aeioustrnl", k=DRAW.randrange(2, 8))) for _ in range(400)]


def texts(n, mark=None):
    out = []
    for _ in range(n):
        words = DRAW.choices(WORDS, k=DRAW.randrange(20, 120))
        if mark:
            for _ in range(3):
                words[DRAW.randrange(len(words))] = DRAW.choice(mark)
        out.append(" ".join(words).encode())
    return out


def test_gradient_of_the_network():
    w = {k: v.astype(float) for k, v in toxicity.new_weights(1).items()}
    inputs, _ = toxicity.windows([b"some words and some more " * 3, b"good day", b""])
    w["embed"] += np.random.default_rng(0).standard_normal(w["embed"].shape) * 0.1
    label = np.arange(inputs.shape[1]) % 2
    loss = lambda: float(np.sum(np.log1p(np.exp(s := toxicity.forward(w, inputs))) - label * s))
    kept = {}
    wrong = 1 / (1 + np.exp(-toxicity.forward(w, inputs, kept))) - label
    for name, slope in toxicity.gradient(w, inputs, wrong, kept).items():
        if name != "x":
            at, step = (0,) * w[name].ndim, 1e-4
            old = w[name][at]
            w[name][at] = old + step
            high = loss()
            w[name][at] = old - step
            assert math.isclose((high - loss()) / (2 * step), slope[at], rel_tol=1e-2, abs_tol=1e-5), name
            w[name][at] = old


def test_toxicity_on_texts_not_seen(spark, odd_docs, no_docs):
    marks = ["grumblefoo", "grumblebar", "snarkzz"]  # stand for insults
    bad, good = texts(150, marks), texts(150)
    net = toxicity.train(bad + good, [1] * 150 + [0] * 150)
    held = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts(60, marks) + texts(60))], "doc_id long, text string")
    right = sum((r["score"] >= 0.5) == (r["doc_id"] < 60) for r in toxicity.score(held, net).collect())
    assert right >= 114
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(odd_docs, net).collect())
    assert toxicity.score(no_docs, net).count() == 0
    assert toxicity.score(odd_docs, toxicity.train([b"a"], [0])).count() == odd_docs.count()


def test_windows_of_many_texts_are_those_of_each():
    some = [*texts(40), b"", b"...", b" ".join(texts(3000)), *texts(5), b"word"]  # the long one ends a run of texts
    together, first = toxicity.windows(some)
    alone = [toxicity.windows([t])[0] for t in some]
    assert np.array_equal(together, np.concatenate(alone, 1))
    assert np.array_equal(np.diff(first), [a.shape[1] for a in alone])


def test_memory_for_the_texts_to_learn_from():
    some = [b" ".join(texts(40)) for _ in range(600)]
    size = sum(map(len, some))
    tracemalloc.start()
    try:
        toxicity.train(some, [0, 1] * 300, epochs=0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert size > 6e6
    assert peak < 60e6 + 8 * size  # the weights and one run of texts, and little for each byte


def test_quality_on_texts_not_seen(spark, odd_docs, no_docs):
    junk = lambda n: [b" ".join(w.upper() + b"!!" for w in t.split()) for t in texts(n)]
    model = quality.train(texts(100) + junk(60), [1] * 100 + [0] * 60)
    held = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts(50) + junk(50))], "doc_id long, text string")
    assert sum((r["score"] >= 0.7) == (r["doc_id"] < 50) for r in quality.score(held, model).collect()) >= 97
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd_docs, model).collect())
    assert quality.score(no_docs, model).count() == 0


def test_descent_finds_the_best_margin():
    rows, signs = [np.array([0]), np.array([1]), np.array([0, 2])], np.array([1.0, -1.0, 1.0])
    w, b = quality.dual_coordinate_descent(rows, np.ones(3), signs, np.full(3, 10.0), rounds=500)
    loss = lambda w, b: 0.5 * (w @ w + b * b) + 10 * sum(max(0, 1 - s * (w[r].sum() + b)) for r, s in zip(rows, signs, strict=True))
    draw = np.random.default_rng(0)
    assert all(loss(w, b) <= loss(w + d[:3], b + d[3]) + 1e-3 for d in draw.standard_normal((200, 4)) * 0.05)


def test_language_model_counts_and_law(spark, odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null")
    words = {r["doc_id"]: (r["text"] or "").lower().split() + [None] for r in docs.collect()}
    counts = Counter(w for r in docs.collect() for w in (r["text"] or "").lower().split() + [None])
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score(docs, docs).collect():
        own = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), len(own), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] <= 0
    assert language_model.score(docs, no_docs).count() == docs.count()
    assert language_model.score(no_docs, docs).count() == 0


def test_every_phrase_of_the_corpus_counts(spark):
    # Invented texts; the phrases in the middle are rare in a corpus of 1.6 million words.
    common = [(i, "a b c d " * 2000) for i in range(200)]
    rare = [(1000 + i, f"left{i} middle{i} right{i}") for i in range(50)]
    training = spark.createDataFrame(common + rare, "doc_id long, text string")
    docs = spark.createDataFrame([(i, f"left{i} middle{i} right{j}") for i in range(50) for j in (i, (i + 1) % 50)], "doc_id long, text string")
    scores = {}
    for r in language_model.score(docs, training).collect():
        scores.setdefault(r["doc_id"], []).append(r["score"])
    assert all(max(s) - min(s) > 3 for s in scores.values())


def test_states_have_probability_one_and_blocks_and_runs_change_nothing(spark, monkeypatch):
    draw = random.Random(0)
    rows = [(i, " ".join(draw.choices("abcd", k=draw.randrange(9)))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grams = Counter(tuple(t[i - n:i]) for _, text in rows for t in [["^", "^", *text.split(), "$"]] for i in range(3, len(t) + 1) for n in (1, 2, 3))
    before = Counter(tuple(t[i - n:i]) for _, text in rows for t in [["^", "^", *text.split()]] for i in range(2, len(t) + 1) for n in (1, 2))
    tokens = sum(n for g, n in grams.items() if len(g) == 1)

    def chance(gram):
        if len(gram) == 1:
            return (grams[gram] + 0.5) / (tokens + 0.5 * 6)
        k = language_model.STRENGTHS[len(gram) - 2]
        return (grams[gram] + k * chance(gram[1:])) / (before[gram[:-1]] + k)

    for context in [(), *before, ("e",), ("e", "a")]:
        assert math.isclose(sum(chance((*context, w)) for w in "abcd$?"), 1)
    want = {i: sum(math.log10(chance(tuple(t[j - 2:j + 1]))) for j in range(2, len(t))) for i, text in rows for t in [["^", "^", *text.split(), "$"]]}
    for size, run in ((language_model.BLOCK, language_model.RUN), (100, 3)):
        monkeypatch.setattr(language_model, "BLOCK", size)
        monkeypatch.setattr(language_model, "RUN", run)
        for training in (docs, docs["doc_id"] >= 0):
            got = {r["doc_id"]: r["score"] for r in language_model.score(docs, training).collect()}
            assert got.keys() == want.keys() and all(math.isclose(got[i], want[i], rel_tol=1e-9) for i in want)
