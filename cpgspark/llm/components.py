"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgspark.llm.storage import saved


def _pointed(pairs: DataFrame) -> DataFrame:
    """Each pair once, larger id first."""
    return (pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each linked id the smallest id that links lead to.

    ``links``: two long columns; direction, repeats, nulls and links to oneself do
    not matter.  Returns id, root, without the roots themselves.  Each pass ties
    the neighbours of every id to the smallest of them, first the larger and then
    the smaller neighbours, until only stars are left; the number of passes grows
    with the logarithm of the longest chain.  Minima are combined before they are
    shuffled and hubs are joined, never gathered.
    """
    left, right = links.columns
    edges = saved(_pointed(links.select(F.col(left).alias("a"), F.col(right).alias("b"))), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _pointed(both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = saved(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(_pointed(small.unionByName(least.select("a", F.col("m").alias("b")))), "links")
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        mark = new
