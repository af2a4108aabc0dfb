"""Connected components of any graph, by alternating large-star and small-star steps.

Each step points neighbours at the smallest node they know of. The number of
steps grows with the logarithm of the longest chain, not with its length, and
there is no limit on it. Every step is a grouped minimum and a join, so a node
with very many edges is combined on the map side and split by adaptive
execution. Steps are cut with `checkpoint()`, which survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node points at the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours point at the smallest of them. Edges go from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its smallest node.

    Nodes may be of any type that can be ordered. Edges with a NULL end and
    edges from a node to itself are left out; a node without other edges is
    therefore not in the result.
    """
    current = (edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               if dict(edges.dtypes)["a"] in ("bigint", "int", "string")
               else edges.filter("a != b").select(F.when(F.col("a") > F.col("b"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                  F.when(F.col("a") > F.col("b"), F.col("b")).otherwise(F.col("a")).alias("b")))
    current = current.distinct().checkpoint()
    before = _state(current)
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint()
        after = _state(current)
        if after == before:
            break
        before = after
    tops = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
