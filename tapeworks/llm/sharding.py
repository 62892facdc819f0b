"""Resharding with the fewest bytes moved.

How much goes from each old shard to each new one is a minimum-cost flow: a byte that stays
costs nothing, a moved one costs 1. Documents move in blocks, which are cut finely enough to
fill the flow closely, and only shards whose documents change are written again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Blocks that each old shard is cut into.
BLOCKS = 1024


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for the line's end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def cheapest_flow(supplies: list[int], capacities: list[int], costs: np.ndarray) -> np.ndarray:
    """How much goes from each supply to each capacity at the least total cost.

    Sends along the cheapest way left, which may take back what was sent before, until all
    is placed. Supplies must fit the capacities together.
    """
    if sum(supplies) > sum(capacities):
        raise ValueError("the capacities are too small")
    m, n = len(supplies), len(capacities)
    flow, left, room = np.zeros((m, n), np.int64), np.array(supplies), np.array(capacities)
    while left.any():
        far = np.concatenate([np.where(left > 0, 0.0, np.inf), np.full(n, np.inf)])
        came = np.full(m + n, -1)
        for _ in range(m + n):
            there = far[:m, None] + costs
            back = np.where(flow > 0, far[None, m:] - costs, np.inf)
            new = np.concatenate([back.min(1), there.min(0)])
            nearer = new < far - 1e-9
            if not nearer.any():
                break
            came = np.where(nearer, np.concatenate([m + back.argmin(1), there.argmin(0)]), came)
            far = np.where(nearer, new, far)
        at = m + int(np.where(room > 0, far[m:], np.inf).argmin())
        way = [at]
        while came[way[-1]] >= 0:
            way.append(int(came[way[-1]]))
        way.reverse()
        steps = [(a, b - m, 1) if a < m else (b, a - m, -1) for a, b in zip(way, way[1:], strict=False)]
        sent = min([left[way[0]], room[at - m], *(flow[i, j] for i, j, sign in steps if sign < 0)])
        for i, j, sign in steps:
            flow[i, j] += sign * sent
        left[way[0]] -= sent
        room[at - m] -= sent
    return flow


def plan(blocks: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """(old shard, block, new shard) for blocks given as (old shard, block, bytes).

    The new shards are as large as each other. Of each old shard, the largest blocks are
    placed first, each where most of the planned flow is still open.
    """
    old = sorted({b[0] for b in blocks})
    sizes = [sum(size for shard, _, size in blocks if shard == o) for o in old]
    total = sum(sizes)
    capacities = [total // shards + (i < total % shards) for i in range(shards)]
    costs = np.array([[float(o != new) for new in range(shards)] for o in old]).reshape(len(old), shards)
    quota = cheapest_flow(sizes, capacities, costs).astype(float)
    used = quota > 0
    over = np.zeros(shards)  # what a shard got beyond its flow so far
    out = []
    for shard, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        i = old.index(shard)
        new = int(np.where(used[i], quota[i] - np.maximum(over, 0), -np.inf).argmax())
        quota[i, new] -= size
        over[new] += max(0.0, min(size, -quota[i, new]))
        out.append((shard, block, new))
    return out


def reshard(docs: DataFrame, shards: int, blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with ``block`` and ``new_shard``, from 0 to ``shards - 1``, nearly equal in bytes.

    ``docs`` needs ``doc_id``, ``text`` and ``shard``, the number of its shard so far (null
    counts as -1). The driver sees one row for each shard and block, however many documents
    there are, and sends where each goes to every task; documents aren't shuffled. Null texts
    count one byte; other columns stay.
    """
    placed = docs.withColumn("shard", F.coalesce(F.col("shard").cast("int"), F.lit(-1))).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    sizes = placed.groupBy("shard", "block").agg(F.sum(text_size(F.col("text"))).alias("size")).collect()
    moves = plan([tuple(r) for r in sizes], shards)
    table = docs.sparkSession.createDataFrame(moves, "shard int, block int, new_shard int")
    return placed.join(F.broadcast(table), ["shard", "block"])


def rewrite(spark: SparkSession, resharded: DataFrame, path: str) -> DataFrame:
    """Write the new shards whose documents change to ``path``, one folder each; return all documents.

    ``resharded`` comes from :func:`reshard`. A shard that neither gets nor gives documents
    stays where it is: it isn't written, and its documents are read from there.
    """
    moved = resharded.where("shard != new_shard").select("shard", "new_shard").distinct().collect()
    changed = F.col("shard").isin(sorted({s for r in moved for s in r}))
    rows = resharded.withColumn("old_shard", F.col("shard")).drop("shard").withColumnRenamed("new_shard", "shard")
    rows.where(changed).write.partitionBy("shard").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).unionByName(rows.where(~changed))
