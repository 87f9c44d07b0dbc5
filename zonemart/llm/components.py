"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return (
        both.join(least, F.col("a") == F.col("of"))
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; b < a in every edge."""
    least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    moved = edges.join(least, F.col("a") == F.col("of")).where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select(F.col("of").alias("a"), F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); component is its smallest node.

    Each step is linear in the edges, whatever the size of a component, and is stored, so a
    lost executor repeats one step at most. The number of steps grows with the logarithm of
    the longest path. Edges with a null and from a node to itself are ignored.
    """
    edges = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while before != (now := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())):
        before = now
        edges = stored(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
