"""Connected components of a graph that is too large for one machine, with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of `edges`.

    `edges` has two columns of one comparable type. Edges count in both directions; those with a
    null end are ignored, and a node with no edge but one to itself is left out. Alternating star
    steps settle in a number of rounds that grows with the logarithm of the longest chain. Each
    round is a table in the shared folder; the loop ends when a round changes nothing.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = stored(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "edges")

    def content(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
                     .first())

    before = content(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "edges")
        after = content(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
