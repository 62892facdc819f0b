"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. A word enters as the sum of vectors for
itself and for its first and last letters, so that forms never seen are known by their
stem. A text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.examples import draw
from tapeworks.llm.words import NOT_ALPHANUMERIC, slices, split, text_bytes

WINDOW = 32
STEP = 24
BUCKETS = 1 << 16
INPUTS = 12
HIDDEN = 8
#: Labelled texts of each class that the network is fitted on, and the longest taken, in bytes.
FIT_TEXTS = 2000
FIT_BYTES = 20_000
#: Texts that a word or part must occur in to get a vector; rarer ones say nothing.
LEAST_TEXTS = 4
#: Letters at the start (positive) or end (negative) of a word that have vectors of their own.
PARTS = (4, 5, 6, -4)


class Network(NamedTuple):
    """Weights by name, and the scale and shift that turn a text's score into a probability."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0


def new_weights(seed: int = 0) -> dict[str, np.ndarray]:
    dice = np.random.default_rng(seed)
    some = lambda *shape, by: (dice.standard_normal(shape) * by).astype(np.float32)
    w = {"embed": np.zeros(((1 + len(PARTS)) * BUCKETS, INPUTS), np.float32)}  # what was never seen says nothing
    for way in ("ahead", "back"):
        w |= {f"{way}_in": some(INPUTS, 3 * HIDDEN, by=0.4), f"{way}_gates": some(HIDDEN, 2 * HIDDEN, by=0.3),
              f"{way}_new": some(HIDDEN, HIDDEN, by=0.3), f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}
    return w | {"look": some(2 * HIDDEN, by=0.3), "out": some(2 * HIDDEN, by=0.3), "bias": np.zeros(1, np.float32)}


class Windows:
    """The input numbers of many windows, made only for those taken: ``these[:, chosen]``.

    What it holds is two bytes for each part of a word, many times less than the numbers of all
    windows or than the running sums that keys come from.
    """

    def __init__(self, parts: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.parts, self.starts, self.ends = parts, starts, ends  # (word, part); a window's first word, and its text's end
        self.shape = WINDOW, len(starts), parts.shape[1]

    def __getitem__(self, at: tuple[slice, slice | np.ndarray]) -> np.ndarray:
        steps, chosen = at
        words = self.starts[chosen] + np.arange(WINDOW)[steps, None]
        there = words < self.ends[chosen]
        inputs = self.parts[np.where(there, words, -1)] + np.arange(self.shape[2], dtype=np.int32) * BUCKETS
        inputs[~there] = -1
        return inputs


def _parts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word and of its first and last letters, and the number of words in each text."""
    words = split(texts, NOT_ALPHANUMERIC)
    parts = np.empty((len(words.keys), 1 + len(PARTS)), np.uint16)
    parts[:, 0] = words.keys % np.uint64(BUCKETS)
    for i, k in enumerate(PARTS, 1):
        ends = np.minimum(words.starts + k, words.ends) if k > 0 else words.ends
        starts = words.starts if k > 0 else np.maximum(words.ends + k, words.starts)
        parts[:, i] = words.part(starts, ends) % np.uint64(BUCKETS)
    return parts, np.diff(words.first)


def cut(texts: list[bytes | None]) -> tuple[Windows, np.ndarray]:
    """The texts' windows, and the first of each text. A text without words has one with nothing in it."""
    none = np.zeros((1, 1 + len(PARTS)), np.uint16)  # stands where a window has no word
    parts, lengths = zip(*(_parts(texts[part]) for part in slices(texts)), (none, np.zeros(0, int)), strict=True)
    lengths = np.concatenate(lengths)
    counts = np.maximum(1, -(-(lengths - WINDOW) // STEP) + 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    text, ends = np.repeat(np.arange(len(lengths)), counts), np.cumsum(lengths)
    starts = (ends - lengths)[text] + (np.arange(first[-1]) - first[text]) * STEP
    return Windows(np.concatenate(parts), starts, ends[text]), first


def windows(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Input numbers (step, window, part; -1 after the end) and the first window of each text."""
    inputs, first = cut(texts)
    return inputs[:, :], first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(w: dict, way: str, x: np.ndarray, there: np.ndarray, keep: list | None) -> np.ndarray:
    """One direction's states at every step; ``keep`` gets what the gradient needs."""
    states = np.zeros((len(x), x.shape[1], HIDDEN), np.float32)
    h = np.zeros(states.shape[1:], np.float32)
    given = x @ w[f"{way}_in"] + w[f"{way}_bias"]
    for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
        gates = _sigmoid(given[t, :, :2 * HIDDEN] + h @ w[f"{way}_gates"])
        update, reset = gates[:, :HIDDEN] * there[t][:, None], gates[:, HIDDEN:]
        new = np.tanh(given[t, :, 2 * HIDDEN:] + (reset * h) @ w[f"{way}_new"])
        if keep is not None:
            keep.append((t, h, update, gates, new))
        h = states[t] = h + update * (new - h)
    return states


def forward(w: dict, inputs: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """A score for each window; above 0 is rather toxic."""
    there = (inputs[:, :, 0] >= 0).astype(np.float32)
    x = w["embed"][inputs[:, :, 0]]
    for i in range(1, inputs.shape[2]):
        x += w["embed"][inputs[:, :, i]]
    x *= there[:, :, None]
    steps = {way: [] if keep is not None else None for way in ("ahead", "back")}
    states = np.concatenate([_read(w, way, x, there, steps[way]) for way in steps], axis=2)
    look = np.exp(np.clip(states @ w["look"], -30, 30)) * there
    look /= np.maximum(look.sum(0), 1e-9)
    pooled = np.einsum("tn,tnh->nh", look, states)
    if keep is not None:
        keep |= {"x": x, "there": there, "steps": steps, "states": states, "look": look, "pooled": pooled}
    return pooled @ w["out"] + w["bias"][0]


def gradient(w: dict, inputs: np.ndarray, wrong: np.ndarray, kept: dict) -> dict[str, np.ndarray]:
    """The gradient for the windows' errors ``wrong``, given what :func:`forward` kept."""
    states, look, x = kept["states"], kept["look"], kept["x"]
    g = {"out": kept["pooled"].T @ wrong, "bias": wrong.sum(keepdims=True)}
    to_pooled = wrong[:, None] * w["out"]
    to_look = look * (np.einsum("tnh,nh->tn", states, to_pooled) - (kept["pooled"] * to_pooled).sum(1))
    g["look"] = np.einsum("tn,tnh->h", to_look, states)
    to_states = look[:, :, None] * to_pooled + to_look[:, :, None] * w["look"]
    to_x = np.zeros_like(x)
    for k, way in enumerate(("ahead", "back")):
        gates_w, new_w = w[f"{way}_gates"], w[f"{way}_new"]
        to_given = np.zeros((*x.shape[:2], 3 * HIDDEN), np.float32)
        g[f"{way}_gates"], g[f"{way}_new"] = np.zeros_like(gates_w), np.zeros_like(new_w)
        carried = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t, h, update, gates, new in reversed(kept["steps"][way]):
            d = carried + to_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
            reset = gates[:, HIDDEN:]
            to_new = d * update * (1 - new * new)
            to_held = to_new @ new_w.T
            to_gates = np.concatenate([d * (new - h) * update * (1 - gates[:, :HIDDEN]), to_held * h * reset * (1 - reset)], 1)
            g[f"{way}_gates"] += h.T @ to_gates
            g[f"{way}_new"] += (reset * h).T @ to_new
            to_given[t] = np.concatenate([to_gates, to_new], 1)
            carried = d * (1 - update) + to_held * reset + to_gates @ gates_w.T
        flat = to_given.reshape(-1, 3 * HIDDEN)
        g[f"{way}_in"], g[f"{way}_bias"] = x.reshape(-1, INPUTS).T @ flat, flat.sum(0)
        to_x += to_given @ w[f"{way}_in"].T
    return g | {"x": to_x * kept["there"][:, :, None]}


def _learn(w: dict, sums: dict, common: np.ndarray, inputs: np.ndarray, toxic: np.ndarray, rate: float) -> None:
    """One step down the gradient, each weight at its own pace (AdaGrad)."""
    kept: dict = {}
    score = forward(w, inputs, kept)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())).astype(np.float32)
    g = gradient(w, inputs, (_sigmoid(score) - toxic) * weight, kept)
    to_x = g.pop("x").reshape(-1, INPUTS)
    for name, d in g.items():
        sums[name] += d * d
        w[name] -= rate * d / np.sqrt(sums[name] + 1e-8)
    rows = inputs.reshape(-1, inputs.shape[2])
    there = rows[:, 0] >= 0
    used, place = np.unique(rows[there], return_inverse=True)
    place = place.reshape(-1, rows.shape[1])
    d = np.stack([np.bincount(place.ravel(), np.repeat(to_x[there, i], rows.shape[1]), len(used)) for i in range(INPUTS)], 1).astype(np.float32)
    used, d = used[common[used]], d[common[used]]
    sums["embed"][used] += (d * d).mean(1, keepdims=True)
    w["embed"][used] -= rate * d / np.sqrt(sums["embed"][used] + 1e-8)


def worst(w: dict, inputs: np.ndarray | Windows, first: np.ndarray, block: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """All windows' scores, and each text's highest."""
    scores = np.concatenate([forward(w, inputs[:, i:i + block]) for i in range(0, inputs.shape[1], block)])
    return scores, np.maximum.reduceat(scores, first[:-1])


def train(texts: list[bytes], toxic: list[int], epochs: int = 8, rate: float = 0.1, seed: int = 0) -> Network:
    """Fit the network to labelled texts.

    Only texts have labels. At first all windows of a toxic text count as toxic; then only
    its worst one does, against the worst and some other windows of clean texts. With texts
    of one class only, every score is near that class's share. A fifth of the texts isn't
    learned from; scores become probabilities by how they fall out there.
    """
    label = np.array(toxic, bool)
    share = (label.sum() + 1) / (len(label) + 2)
    w = new_weights(seed)
    if label.all() or not label.any():
        return Network(w, 0.0, float(np.log(share / (1 - share))))
    dice = np.random.default_rng(seed)
    order = np.argsort(dice.random(len(texts)) + 2 * label, kind="stable")  # every fifth text of a class is kept for the end
    apart = order[::5] if label.sum() >= 10 else order
    some = np.setdiff1d(order, apart) if label.sum() >= 10 else order
    apart_texts, apart_label = [texts[i] for i in apart], label[apart]
    texts, label = [texts[i] for i in some], label[some]
    inputs, first = cut(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    times = np.zeros(len(w["embed"]), np.int32)
    for a, b in zip(first[:-1], first[1:], strict=True):
        seen = np.unique(inputs[:, a:b])
        times[seen[seen >= 0]] += 1
    common = times >= LEAST_TEXTS
    sums = {name: np.zeros_like(x if name != "embed" else x[:, :1]) for name, x in w.items()}
    for epoch in range(epochs):
        if epoch < 2:
            chosen = np.arange(len(text))
        else:
            scores, top = worst(w, inputs, first)
            chosen = np.flatnonzero((scores == top[text]) | ~label[text] & (dice.random(len(text)) < 0.2))
        chosen = np.tile(chosen, max(1, 12_000 // len(chosen)))
        dice.shuffle(chosen)
        for i in range(0, len(chosen), 256):
            some = chosen[i:i + 256]
            _learn(w, sums, common, inputs[:, some], label[text[some]], rate)
    return _calibrated(w, worst(w, *cut(apart_texts))[1], apart_label)


def _calibrated(w: dict, score: np.ndarray, label: np.ndarray) -> Network:
    """Scale and shift that make the scores probabilities, by logistic regression."""
    x = np.stack([score, np.ones_like(score)], 1).astype(float)
    # targets just short of 0 and 1, so that classes that don't overlap have a best fit too
    aim = np.where(label, (label.sum() + 1) / (label.sum() + 2), 1 / ((~label).sum() + 2))
    fit = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ fit)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.01
        step = np.linalg.solve(curve, x.T @ (aim - p) - 0.01 * fit)
        fit = fit + step * min(1.0, 1 / max(1e-9, np.abs(step).max()))
    return Network(w, float(max(fit[0], 0.0)), float(fit[1]))


def fit(docs: DataFrame, labels: DataFrame, texts: int = FIT_TEXTS, longest: int = FIT_BYTES) -> Network:
    """A network fitted on documents whose ``toxic`` (0 or 1) is in ``labels``.

    Up to ``texts`` documents of each class are learned from, none longer than ``longest`` bytes:
    so much fits the driver however large the corpus is.
    """
    return train(*draw(docs, labels, "toxic", texts, longest))


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from all windows of its whole text.

    Null, empty and blank texts get the score of a window without words. Other columns are
    ignored, and repeated rows are scored each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = sent.value
        for batch in batches:
            texts = text_bytes(batch)
            top = np.concatenate([np.zeros(0), *(worst(net.weights, *windows(texts[part]))[1] for part in slices(texts))])
            p = _sigmoid(net.scale * top.astype(float) + net.shift)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def fold(column: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its number."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds
