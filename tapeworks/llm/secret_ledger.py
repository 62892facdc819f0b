"""Secrets in every version of every text, each distinct content scanned once.

A ledger on storage remembers which contents were scanned by which version of each rule, and
what was found. A later run scans only contents that are new, and old ones only by rules that
changed since; findings are then joined back to all rows that hold the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm.words import slices
from tapeworks.session import scratch_path

FOUND = "array<struct<rule: string, start: int, end: int>>"
#: Contents to scan that are few enough to send to every task: 32 bytes each.
FEW_CONTENTS = 100_000


class Rule(NamedTuple):
    """A pattern, how long the match's last group (or the match) must be, and the rule's version.

    Whoever changes a pattern raises its version; all contents are then scanned by it again.
    """

    pattern: str
    least: int = 1
    version: int = 1


_APART = r"(?<![A-Za-z0-9_-])"
#: A value named as a secret, a cloud access key, a long hexadecimal number; then the heading of
#: a private key, a signed web token, and a password in an address.
RULES = {
    "assign": Rule(r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 8),
    "access": Rule(r"AKIA[A-Z0-9]{12,}", 16),
    "hex": Rule(r"(?<![0-9a-f])[0-9a-f]{32,}", 32),
    "private_key": Rule(r"-----BEGIN (?:[A-Z]{2,9} ){0,2}PRIVATE KEY-----"),
    "web_token": Rule(_APART + r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+"),
    "address": Rule(r"(?<=://)[^\s:/@]{1,64}:[^\s:/@]{6,128}(?=@)"),
}


def scan(text: str, rules: dict[str, Rule]) -> list[tuple[str, int, int]]:
    """Each rule's matches, from left to right without overlaps, as places in the text."""
    found = []
    for name, rule in rules.items():
        pattern = re.compile(rule.pattern, re.ASCII)
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= rule.least:
                found.append((name, *match.span()))
    return found


def content_id(column: str = "text") -> Column:
    """The address of a content: its SHA-256. A null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(column), F.lit("")).cast("binary"), 256))


def _by(rules: dict[str, Rule]) -> Column:
    return F.array(*[F.lit(f"{name}/{rule.version}") for name, rule in rules.items()])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """What was scanned so far: ``content``, ``scanned_by`` (rule/version) and ``found``."""
    from tapeworks.sinks.keyed import table_exists

    schema = f"content binary, scanned_by array<string>, found {FOUND}"
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def update(spark: SparkSession, texts: DataFrame, path: str, rules: dict[str, Rule] | None = None) -> None:
    """Scan what the ledger at ``path`` lacks of ``texts`` (column ``text``), and add it there.

    A content is scanned only by those rule versions that haven't seen it. Copies are merged
    before they are shuffled, so a text that a third of all rows hold is no burden. A run that
    was cut off leaves the ledger as it was; repeating one adds nothing.
    """
    rules = RULES if rules is None else rules
    texts = texts.select(content_id().alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    done = read_ledger(spark, path).groupBy("content").agg(F.flatten(F.collect_set("scanned_by")).alias("seen"))
    due = texts.select("content").distinct().join(done, "content", "left").select(
        "content", F.array_except(_by(rules), F.coalesce("seen", F.array().cast("array<string>"))).alias("due")).where(F.size("due") > 0)
    todo = scratch_path(spark, "unseen")
    due.write.parquet(todo)
    due = spark.read.parquet(todo)
    count = due.count()
    if not count:
        return
    if count <= FEW_CONTENTS:
        texts = texts.join(F.broadcast(due.select("content")), "content", "left_semi")
    unseen = texts.groupBy("content").agg(F.first("text").alias("text")).join(due, "content")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            names = [{pair.rsplit("/", 1)[0] for pair in pairs} for pairs in batch.column("due").to_pylist()]
            found = [[dict(zip(("rule", "start", "end"), f, strict=True)) for f in scan(text.as_py(), {n: r for n, r in rules.items() if n in wanted})]
                     for text, wanted in zip(batch.column("text"), names, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("content"), batch.column("due"), pa.array(found, kind)], ["content", "scanned_by", "found"])

    unseen.select("content", "due", "text").mapInArrow(scanned, f"content binary, scanned_by array<string>, found {FOUND}").write.mode("append").parquet(path)


def findings(spark: SparkSession, texts: DataFrame, path: str, rules: dict[str, Rule] | None = None) -> DataFrame:
    """``texts`` with ``found``: each secret's rule, start and end (code points, end exclusive).

    They are in order of their start, then of the rules. Only contents with findings travel to
    the rows; all others get an empty list, as do null and empty texts. Rows, repeated ones
    too, and other columns stay, but for any named ``found`` or ``_content``.
    """
    rules = RULES if rules is None else rules
    now = [f"{name}/{rule.version}" for name, rule in rules.items()]
    held = F.filter("scanned_by", lambda pair: pair.isin(now))
    current = F.filter("found", lambda f: F.exists(held, lambda pair: F.regexp_extract(pair, "^(.*)/", 1) == f["rule"]))
    known = (read_ledger(spark, path).where(F.size("found") > 0).select("content", current.alias("some")).where(F.size("some") > 0)
             .groupBy(F.col("content").alias("_content")).agg(F.array_distinct(F.flatten(F.collect_list("some"))).alias("_found")))
    place = lambda f: F.array_position(F.array(*[F.lit(n) for n in rules]), f["rule"])
    keyed = F.transform("_found", lambda f: F.struct(f["start"].alias("start"), place(f).alias("place"), f.alias("f")))
    ordered = F.transform(F.array_sort(keyed), lambda k: k["f"])
    # with the address as a column, texts that nobody asks for stay out of the join
    rows = texts.drop("found").withColumn("_content", content_id()).join(known, "_content", "left")
    return rows.select(*[F.col(f"`{c}`") for c in texts.columns if c not in ("found", "_content")], F.coalesce(ordered, F.array().cast(FOUND)).alias("found"))
