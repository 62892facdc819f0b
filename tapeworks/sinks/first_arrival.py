"""First-arrival keyed table: each key keeps the row that precedes all others.

The order is a total order on rows (for bars: earliest received, then least volume,
then least close). Applying batches in any split, in any order, and replaying any of
them leaves the same table, which is what a load needs when it can't choose how files
land, or where a stream cuts its micro-batches.

A batch usually only adds keys, which are appended. Only partitions where it holds an
earlier row for a stored key are rewritten, by dynamic partition overwrite.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.functions.columns import first_per_key
from tapeworks.session import scratch_path
from tapeworks.sinks.keyed import FILE_ROWS, _publish, _remove_own, _stored_like, covered_by, table_exists


def _keyed(rows: DataFrame, others: DataFrame, keys: list[str], how: str) -> DataFrame:
    """A semi or anti join on the key, where a NULL equals a NULL."""
    there = others.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    return rows.join(there, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]), how)


def apply_first_arrival(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                        order: list[Column], partition_col: str, max_rows_per_file: int = FILE_ROWS) -> int:
    """Merge a batch into the table at ``path`` keeping the first row per key.

    Returns the number of rows the batch contributed. The batch must carry
    ``partition_col``; only the partitions it touches are read, and of the rows stored
    there only those with a key of the batch are compared.
    """
    landed, won, rewritten = (scratch_path(spark, name) for name in ("first", "won", "rewritten"))
    try:
        first_per_key(batch, keys, order).write.parquet(landed)
        first = spark.read.schema(batch.schema).parquet(landed)
        if not table_exists(spark, path):
            n = first.count()
            if n:
                _publish(first, path, keys, partition_col, "append", max_rows_per_file)
            return n
        stored = covered_by(_stored_like(spark, path, first, partition_col), first, partition_col).select(*first.columns)
        tagged = (_keyed(stored, first, keys, "left_semi").withColumn("_stored", F.lit(True))
                  .unionByName(first.withColumn("_stored", F.lit(False))))
        # Stored rows win exact ties, so a replay changes nothing.
        contested = F.count("*").over(Window.partitionBy(*keys)) > 1
        best = first_per_key(tagged.withColumn("_replaces", contested), keys, [*order, F.desc("_stored")])
        best.where("!_stored").drop("_stored").write.parquet(won)
        new = spark.read.parquet(won)
        n = new.count()
        days = [r[0] for r in new.where("_replaces").select(partition_col).distinct().collect()]  # at most the calendar's days
        within = F.coalesce(F.col(partition_col).isin([d for d in days if d is not None]), F.lit(None in days))
        new = new.drop("_replaces")
        if days:
            kept = _keyed(stored.where(within), new, keys, "left_anti").select(*new.columns)
            kept.unionByName(new.where(within)).write.parquet(rewritten)
            _publish(spark.read.parquet(rewritten), path, keys, partition_col, "overwrite", max_rows_per_file)
        if n:
            _publish(new.where(~within) if days else new, path, keys, partition_col, "append", max_rows_per_file)
        return n
    finally:
        for folder in (landed, won, rewritten):
            _remove_own(spark, folder)
