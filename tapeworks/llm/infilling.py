"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two line ends into prefix, middle and suffix; the middle moves to the end,
and marks tell the parts. Where the cuts fall depends only on the document's number, so every
run gives the same result, whatever machine a document is on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.boundaries import BoundarySet
from tapeworks.llm.words import slices, text_bytes

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class Marks(NamedTuple):
    """What stands before each part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def line_ends(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Where lines end in texts that follow each other in ``data``, and 0.

    ``starts`` has where each text starts, and where the last one ends. A text's last line
    needs no line break.
    """
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    return np.unique(np.concatenate([breaks, starts, [0]]))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the document's number and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearrange(ids: list[int | None], texts: list[bytes | None], marks: Marks, seed: int, share: int, suffix_first: int) -> list[list]:
    """The columns of ``SCHEMA`` for some documents.

    All their line ends go into one set. A text's cut after so many lines is then the set's
    member of that rank, counted from the text's start.
    """
    texts = [t or b"" for t in texts]
    data = b"".join(texts)
    starts = np.cumsum([0, *map(len, texts)])
    ends = line_ends(data, starts)
    first = np.searchsorted(ends, starts)
    counts = np.diff(first)
    drawn = np.array([draws(i, seed) for i in ids], np.int64).reshape(-1, 4)
    ranks = np.sort(drawn[:, :2] % (counts + 1)[:, None], axis=1) + first[:-1, None]
    cuts = BoundarySet(ends).select(ranks.ravel()).reshape(-1, 2)
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    sizes = np.diff(chars[np.column_stack([starts[:-1], cuts])], axis=1).tolist()
    p, s, m = (mark.encode() for mark in marks)
    rows = []
    for i, text in enumerate(texts):
        if not text or drawn[i, 2] % 100 >= share or p in text or s in text or m in text:
            rows.append((ids[i], counts[i], "plain", None, None, text))
            continue
        a, b = (cuts[i] - starts[i]).tolist()
        form = "spm" if drawn[i, 3] % 100 < suffix_first else "psm"
        parts = (s, text[b:], p, text[:a]) if form == "spm" else (p, text[:a], s, text[b:])
        rows.append((ids[i], counts[i], form, *sizes[i], b"".join((*parts, m, text[a:b]))))
    return [list(c) for c in zip(*rows, strict=True)]


def transform(docs: DataFrame, marks: Marks = Marks(), seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """Each document's whole text (``doc_id``, ``text``), cut at line ends and rearranged.

    Returns ``n`` (its lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.
    ``share`` percent of the texts are rearranged, and of these ``suffix_first`` percent start
    with their suffix (``spm``), the others with their prefix (``psm``). Empty and null texts, and
    those that hold one of ``marks`` already, stay as they are (``plain``, without sizes). Rows
    without a number are cut alike, repeated rows too; other columns are ignored, and an
    empty table gives an empty one.
    """

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), text_bytes(batch)
            for part in slices(texts):
                columns = rearrange(ids[part], texts[part], marks, seed, share, suffix_first)
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                *rest, output = (pa.array(c, k) for c, k in zip(columns, kinds, strict=True))
                yield pa.RecordBatch.from_arrays([*rest, output.view(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(rearranged, SCHEMA)


def restored(output: str = "output", form: str = "form", marks: Marks = Marks()) -> Column:
    """The text that a rearranged one was made from; no part of it holds a mark."""
    text = F.col(output)

    def part(mark: str, until: str | None) -> Column:
        rest = F.split_part(text, F.lit(mark), F.lit(2))
        return F.split_part(rest, F.lit(until), F.lit(1)) if until else rest

    psm = F.concat(part(marks.prefix, marks.suffix), part(marks.middle, None), part(marks.suffix, marks.middle))
    spm = F.concat(part(marks.prefix, marks.middle), part(marks.middle, None), part(marks.suffix, marks.prefix))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(text)
