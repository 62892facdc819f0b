"""Labelled texts for a model to learn from, in a number that fits one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw(docs: DataFrame, labels: DataFrame, label: str, count: int, longest: int) -> tuple[list[bytes], list[int]]:
    """Texts and labels (0 or 1) of up to ``count`` documents of each class.

    The documents are drawn from ``labels`` (``doc_id``, ``label``) alone, by a hash of their
    number. So only their numbers travel, to where the texts are, and no other text moves. Texts
    of more than ``longest`` bytes are left out; null texts count as empty. Rows without a
    label or number are ignored; of repeated ones, one counts. Both lists may be empty.
    """
    named = labels.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("_id"), F.col(label).alias("_label"))
    # a few thousand numbers, whatever the tables' size
    drawn = reduce(DataFrame.union, [named.where(F.col("_label") == c).distinct().orderBy(F.xxhash64("_id"), "_id").limit(count) for c in (0, 1)])
    text = F.coalesce("text", F.lit("")).cast("binary")
    found = docs.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).where(F.octet_length(text) <= longest)
    rows = found.groupBy("_id", F.col("_label").cast("int").alias("_label")).agg(F.min(text).alias("text")).collect()
    rows.sort(key=lambda r: (r["_label"], r["_id"]))
    return [bytes(r["text"]) for r in rows], [r["_label"] for r in rows]
