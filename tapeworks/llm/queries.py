"""The corpus operators applied to whole tables of a data folder.

Each function takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm import bpe, decontaminate, embeddings, infilling, language_model, pii, quality, secret_ledger, sharding, simhash, toxicity, warc
from tapeworks.functions.positions import positions_by_block
from tapeworks.session import scratch_path
from tapeworks.sources.tables import read_table

#: Keys the pseudonyms where no key of one's own is given; a real one belongs in a secret store.
DEMO_KEY = "not-a-secret"


def rank_file(folder: str | None = None) -> Path:
    """The English rank file in the tokenizer folder (by default, TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def bpe_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and digests of its token numbers and of their decoding."""
    tokens = bpe.encode(read_table(spark, root, "documents"), bpe.read_ranks(rank_file()), back=True)
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(numbers.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values that were."""
    docs = read_table(spark, root, "documents")
    return pii.pseudonymize(docs.select("doc_id", "text"), DEMO_KEY, changes="n_replaced")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    network = toxicity.fit(docs, read_table(spark, root, "labels").where(toxicity.fold("doc_id", 5) != 0))
    return toxicity.score(docs, network).select(
        "doc_id", (toxicity.fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold a passage of."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = quality.fit(docs, read_table(spark, root, "labels").where(toxicity.fold("doc_id", 4) != 2))
    return quality.score(docs, model).select(
        "doc_id", (toxicity.fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links and near-duplicate component."""
    return embeddings.near_duplicates(read_table(spark, root, "embeddings"))


def resharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents moved from six uneven shards, by source, to eight of nearly equal size.

    Returns each document's new shard and its place in it, as read back from the new files, or
    from the old ones where a shard stays as it is.
    """
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", (F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % 6).cast("int").alias("shard"))
    path = scratch_path(spark, "shards")
    stored = sharding.rewrite(spark, sharding.reshard(docs, 8), path)
    text = F.coalesce("text", F.lit(""))
    rows = stored.select("doc_id", sharding.text_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         "shard", (F.col("old_shard") * sharding.BLOCKS + F.col("block")).alias("block")).checkpoint()
    placed = positions_by_block(rows, ["shard"], "block", ["doc_id", "text_crc32"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-probability, learned from those outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    held_out = toxicity.fold("doc_id", 5) == 1
    return language_model.score(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to web archives and read back: payload size and digest, and what revisits what."""
    path = scratch_path(spark, "archives")
    warc.write(spark, read_table(spark, root, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long")
    records = warc.read(spark, path).select(
        number("id").alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"),
        F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"), F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to")).checkpoint()
    targets = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("target_bytes"))
    return records.join(targets, "refers_to", "left").select(
        "page_id", F.coalesce("target_bytes", "own_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle: where it was cut, and digests of the
    result and of the text rebuilt from it."""
    texts = infilling.transform(read_table(spark, root, "documents"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                        digest(infilling.restored()).alias("restored_sha256"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets, from a ledger of all distinct texts: how many of the three plain
    kinds, a digest of their places, and the places of all kinds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    path = scratch_path(spark, "ledger")
    secret_ledger.update(spark, docs, path)
    plain = ("assign", "access", "hex")
    spans = lambda found: F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["rule"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("found", lambda f: f["rule"].isin(*kinds))
    return secret_ledger.findings(spark, docs, path).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in plain], F.sha2(spans(of(*plain)).cast("binary"), 256).alias("base_sha256"),
        spans(F.col("found")).alias("spans"))
