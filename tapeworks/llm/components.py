"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes that have a link.

    ``links`` has two columns of node numbers. In each round every node moves to the
    neighbour that comes first in a random order, links are carried over, and those within
    one node vanish; the number of links left falls by a constant factor, however long the
    chains or large the hubs are. Rounds are cut off by checkpoints. Links with a null end
    and links from a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(a.cast("long").alias("a"), b.cast("long").alias("b")).where("a != b")
    edges = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = None
    while not edges.isEmpty():
        first = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("to")))
        moves = edges.groupBy("a").agg(first.alias("near")).select(
            "a", F.least("near", F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("to")))["to"].alias("to"))
        if labels is None:
            labels = moves.select(F.col("a").alias("node"), F.col("to").alias("root")).checkpoint()
        else:
            labels = labels.join(moves, labels["root"] == moves["a"], "left").select(
                "node", F.coalesce("to", "root").alias("root")).checkpoint()
        left = moves.select("a", F.col("to").alias("a_to"))
        right = moves.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        edges = edges.join(left, "a").join(right, "b").where("a_to != b_to").select(
            F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct().checkpoint()
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
