"""Distributed row positions, without a window over a whole table or symbol.

A row's position within its group is the number of rows of earlier blocks plus its
rank inside its own block. Blocks are small (a symbol's day of minutes, or one
range partition), and only the per-block counts, one row per block, pass through a
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions_by_block(df: DataFrame, keys: list[str], block: str, order: list[Column | str],
                       name: str = "position") -> DataFrame:
    """Number each ``keys`` group's rows from 0, in ``block`` then ``order`` order.

    ``block`` must be constant for a run of consecutive rows in that order (e.g. the
    trade date of a symbol's minutes).
    """
    counts = df.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_block_rows"))
    w = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_block_rows").over(w), F.lit(0))) \
        .drop("_block_rows")
    inner = Window.partitionBy(*keys, block).orderBy(*order)
    return (
        df.withColumn("_inner", F.row_number().over(inner) - 1)
        .join(offsets, [*keys, block], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_inner")).cast("bigint"))
        .drop("_offset", "_inner")
    )


def global_positions(df: DataFrame, order: list[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Number all rows from 0 in ``order``: range-partition, then count per partition."""
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
    return positions_by_block(ranged.withColumn("_all", F.lit(0)), ["_all"], "_part",
                              list(order), name).drop("_all", "_part")
