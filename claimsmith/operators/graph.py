"""Connected components of large graphs through joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.config import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the least node around it."""
    both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least.select("hi", "least")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``links`` holds pairs of longs in two columns.  Returns ``node`` and
    ``component`` for every node that is linked to another one.  Rounds of
    large and small stars shrink every component to a star around its least
    node; the number of rounds grows with the logarithm of the longest path.
    A node with very many neighbours is reduced before the shuffle, and its
    join is split by Spark's skew handling.
    """
    a, b = links.columns
    edges = materialize(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(edges.select("lo", "lo").distinct())
        state = seen
        edges = materialize(_small_star(_large_star(edges)))
