"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` holds the long columns ``a`` and ``b``. Rounds of two steps turn
    the graph into stars around the smallest nodes: first each node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. The
    number of rounds grows with the logarithm of the longest path. No step
    gathers the neighbours of a node, so a hub may have any number of them.

    Returns ``node`` and ``component``; self loops and NULLs are ignored.
    """
    edges = keep(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(centre, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = keep(small.select("e.*").where("a != b").distinct(), "edges")
        roles = edges.select("a", F.lit(1).alias("out")).union(edges.select("b", F.lit(0)))
        open_nodes = roles.groupBy("a").agg(F.sum("out").alias("out"), F.min("out").alias("least")).where(
            "out > 1 or (out = 1 and least = 0)")
        if open_nodes.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
