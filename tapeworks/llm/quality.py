"""Document quality by a linear model over n-gram indicators weighted by naive Bayes.

Each indicator says whether an n-gram occurs in a text. It is scaled by the logarithm of how
much likelier good texts have it than bad ones; then a support vector machine is fitted by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.examples import draw
from tapeworks.llm.words import Words, slices, split, text_bytes

BUCKETS = 1 << 18
#: Labelled texts of each class that the support vector machine is fitted on, and the longest
#: taken, in bytes.
FIT_TEXTS = 3000
FIT_BYTES = 50_000
#: Cost of a violated margin.
COST = 1.0
#: Texts that an n-gram must occur in to count.
LEAST_TEXTS = 3
#: Longest run of word forms that counts as one n-gram.
FORM_RUN = 4


class Model(NamedTuple):
    """A weight for each n-gram bucket, and what turns a text's sum into a probability."""

    weights: np.ndarray
    bias: float
    scale: float
    shift: float


def _forms(words: Words) -> np.ndarray:
    """A small number for what a word looks like: its letters' case, its length, marks at its
    end, digits, and whether it repeats the word before it."""
    raw = np.frombuffer(words.data, np.uint8)
    first, last = raw[words.starts], raw[words.ends - 1]
    second = raw[np.minimum(words.starts + 1, words.ends - 1)]
    kind = np.zeros(256, np.int64)
    kind[48:58], kind[65:91], kind[97:123], kind[128:] = 1, 2, 3, 3
    for i, mark in enumerate(b".,;:!?\"')(|*#$%&-=<>{}", 4):
        kind[mark] = i
    same = np.concatenate([[False], words.keys[1:] == words.keys[:-1]])
    same[words.first[:-1][words.first[:-1] < len(same)]] = False
    size = np.minimum(words.ends - words.starts, 12) // 4
    return (((kind[first] * 32 + kind[second]) * 32 + kind[last]) * 4 + size) * 2 + same


def features(texts: list[bytes | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text, end to end, and where each text's begin.

    N-grams are words, pairs of words, and runs of one to ``FORM_RUN`` word forms. With
    ``wanted``, only buckets that it has True for are returned.
    """
    words = split(texts)
    text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(words.first))
    turn = np.uint64(0x9E3779B97F4A7C15)
    forms = _forms(words).astype(np.uint64) if len(words.keys) else words.keys
    grams, of = [words.keys], [text]
    for row, longest in ((words.keys, 2), (forms, FORM_RUN)):
        keys = row
        for n in range(1, longest + 1):
            if n > 1:
                keys = keys[:-1] * turn + row[n - 1:]
            if row is forms or n > 1:
                whole = text[:len(keys)] == text[n - 1:]
                mixed = keys[whole] * turn + np.uint64(n + 8 * (row is forms))
                grams.append(mixed ^ (mixed >> np.uint64(29)))
                of.append(text[:len(keys)][whole])
    buckets, of = (np.concatenate(grams) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(of)
    if wanted is not None:
        chosen = wanted[buckets]
        buckets, of = buckets[chosen], of[chosen]
    found = np.unique(of * BUCKETS + buckets)
    return found % BUCKETS, np.searchsorted(found, np.arange(len(texts) + 1) * BUCKETS)


def dual_coordinate_descent(rows: list[np.ndarray], scales: np.ndarray, signs: np.ndarray, costs: np.ndarray,
                            rounds: int = 20, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias with the least squared length plus hinge loss.

    ``rows`` are the indicators that each text has; an indicator's value is its scale. One
    text's dual variable is solved at a time, and the weights follow.
    """
    weights, bias = np.zeros(len(scales)), 0.0
    alpha = np.zeros(len(rows))
    sizes = np.array([1 + (scales[r] ** 2).sum() for r in rows])
    dice = np.random.default_rng(seed)
    for _ in range(rounds):
        most = 0.0
        for i in dice.permutation(len(rows)):
            row, sign = rows[i], signs[i]
            values = scales[row]
            slope = sign * (weights[row] @ values + bias) - 1
            new = min(max(alpha[i] - slope / sizes[i], 0.0), costs[i])
            if change := new - alpha[i]:
                weights[row] += change * sign * values
                bias += change * sign
                alpha[i] = new
                most = max(most, abs(change) * sizes[i])
        if most < 1e-3:
            break
    return weights, bias


def train(texts: list[bytes], good: list[int]) -> Model:
    """Fit the model. With texts of one class only, every score is near that class's share."""
    label = np.array(good, bool)
    share = (label.sum() + 1) / (len(label) + 2)
    if label.all() or not label.any():
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    rows = []
    for part in slices(texts):
        found, first = features(texts[part])
        rows += [found[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    have = [np.bincount(np.concatenate([r for r, g in zip(rows, label, strict=True) if g == c]), minlength=BUCKETS) for c in (False, True)]
    ratio = np.log((have[1] + 1) / (label.sum() + 2)) - np.log((have[0] + 1) / ((~label).sum() + 2))
    ratio[have[0] + have[1] < LEAST_TEXTS] = 0
    rows = [r[ratio[r] != 0] for r in rows]
    lengths = np.array([max(1.0, np.sqrt((ratio[r] ** 2).sum())) for r in rows])
    signs = np.where(label, 1.0, -1.0)
    costs = COST * np.where(label, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    apart = np.arange(len(rows)) % 5 == 0  # what the scores mean is learned on texts set apart
    if min(label[apart].sum(), (~label[apart]).sum()) < 3:
        apart[:] = True
    fitted = ~apart if not apart.all() else apart
    scale = ratio / np.median(lengths)
    weights, bias = dual_coordinate_descent([r for r, f in zip(rows, fitted, strict=True) if f], scale, signs[fitted], costs[fitted])
    weights = weights * scale
    sums = np.array([weights[r].sum() + bias for r, a in zip(rows, apart, strict=True) if a])
    fit, aim = np.zeros(2), np.where(label[apart], (label[apart].sum() + 1) / (label[apart].sum() + 2), 1 / ((~label[apart]).sum() + 2))
    x = np.stack([sums, np.ones_like(sums)], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.01, x.T @ (aim - p) - 0.01 * fit)
        fit = fit + step * min(1.0, 1 / max(1e-9, np.abs(step).max()))
    return Model(weights.astype(np.float32), float(bias), float(max(fit[0], 0.0)), float(fit[1]))


def probabilities(texts: list[bytes | None], model: Model) -> np.ndarray:
    """How likely each text is good."""
    found, first = features(texts, model.weights != 0)
    sums = np.concatenate([[0.0], np.cumsum(model.weights[found], dtype=np.float64)])
    return 1 / (1 + np.exp(-np.clip(model.scale * (sums[first[1:]] - sums[first[:-1]] + model.bias) + model.shift, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, texts: int = FIT_TEXTS, longest: int = FIT_BYTES) -> Model:
    """A model fitted on documents whose ``quality`` (0 or 1) is in ``labels``.

    Up to ``texts`` documents of each class are learned from, none longer than ``longest`` bytes:
    so much fits the driver however large the corpus is.
    """
    return train(*draw(docs, labels, "quality", texts, longest))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document's whole text.

    Null, empty and blank texts get the score of a text without n-grams. Other columns are
    ignored, and repeated rows are scored each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch)
            p = np.concatenate([np.zeros(0), *(probabilities(texts[part], sent.value) for part in slices(texts))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scored, "doc_id long, score double")
