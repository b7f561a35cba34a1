"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def own_exchange(key: str) -> Column:
    """A whole-number key in another guise, for joins of rows with a table
    that was grouped by it. Grouped by the plain key, that table would be
    joined where it lies; so it gets an exchange too, and only joins with one
    on both sides are split by adaptive execution when a key is hot."""
    return F.bitwise_not(F.col(key))


def connected_components(edges: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Label every node of the edges (long columns a and b) with the smallest
    node of its component: node, component.

    Every round hangs each node's larger neighbours, then its smaller ones,
    under its smallest neighbour, which shortens paths by a factor, until only
    stars are left. A node with very many neighbours is reduced by a partially
    aggregated minimum and joined back, never gathered. store writes the edges
    of each round and returns the written table, so a lost executor costs one
    round at most; the result reads the last one.
    """
    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(own_exchange("a").alias("u"), F.least("a", "m").alias("m"))
        larger = (
            both.join(least, own_exchange("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(lowest.select(own_exchange("a").alias("u"), "m"), own_exchange("a") == F.col("u"))
        edges = store(
            joined.select("b", "m")
            .where("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(lowest.select("a", F.col("m").alias("b")))
            .distinct()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node hangs under one other at most, and none under a hanging one."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    )
    return roles.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs + holds > 1 and hangs > 0").isEmpty()
