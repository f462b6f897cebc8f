"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.ranking import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for each node of ``edges (a, b)``; a component is named by its smallest id.

    Alternating star contraction: each round links the neighbours of every
    node to the smallest of them, first the larger ones, then the smaller
    ones, until each component is one star. Rounds grow with the logarithm of
    the longest path. Nodes with many edges are pre-aggregated.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = _down(edges).checkpoint()
    before = None
    while (state := edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("larger"))
        large = _down(larger.join(least, "a").select(F.col("larger").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _down(small.unionByName(least.withColumnRenamed("least", "b"))).checkpoint()
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a > b").distinct())
