"""From raw documents to tokens: toxic, repeated and leaked texts go, personal data is replaced.

Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm import bpe, decontaminate, pii, queries, simhash, toxicity
from tapeworks.session import scratch_path
from tapeworks.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity network scores under 0.5; rows with a null ``doc_id`` stay."""
    labels = read_table(spark, root, "labels").where(toxicity.fold("doc_id", 5) != 0)
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    return docs.join(scores.where("score >= 0.5").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.remove_leaks(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, personal data replaced by pseudonyms."""
    return pii.pseudonymize(docs, queries.DEMO_KEY)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token numbers, and a digest of the bytes that these decode to."""
    tokens = bpe.encode(docs, bpe.read_ranks(queries.rank_file()), back=True)
    return tokens.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the folder's documents; each result is written, then read by the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
