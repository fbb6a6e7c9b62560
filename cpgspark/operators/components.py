"""Groups of connected nodes in large link tables.

A link table has columns ``src`` and ``dst``.  Minima are combined before they
are shuffled and hubs are joined, never gathered into one row; every pass is
written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgspark.session import keep_partitioned, written


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller."""
    return (links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def smallest_connected(links: DataFrame) -> DataFrame:
    """For each linked node the smallest one that links lead to, in whatever direction.

    Returns id, root, without the roots themselves; repeated links, nulls and links
    to oneself do not matter.  Each pass ties the neighbours of every node to the
    smallest of them, first the larger and then the smaller neighbours, until only
    stars are left; the number of passes grows with the logarithm of the longest chain.
    """
    edges = written(_downwards(links))
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"))
        larger = written(_downwards(both.where(F.col("dst") > F.col("src")).join(least, "src")
                                    .select(F.col("dst").alias("src"), F.col("root").alias("dst"))))
        least = larger.groupBy("src").agg(F.min("dst").alias("root"))
        smaller = larger.join(least, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        edges = written(_downwards(smaller.unionByName(least.select("src", F.col("root").alias("dst")))))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("src").alias("id"), F.col("dst").alias("root"))
        mark = now


def links_between_cycles(links: DataFrame) -> DataFrame:
    """The links that lie on a cycle or on a path from one to another.

    Links from a node that nothing leads to, and to a node that leads nowhere,
    are dropped until none is left; no cycle loses a link.
    """
    links = written(links.select("src", "dst").distinct())
    before, now = None, links.count()
    while now and now != before:
        starts = links.select(F.col("src").alias("dst")).distinct()
        ends = links.select(F.col("dst").alias("src")).distinct()
        links = written(links.join(starts, "dst", "left_semi").join(ends, "src", "left_semi").select("src", "dst"))
        before, now = now, links.count()
    return links


def _least_reaching(links: DataFrame) -> DataFrame:
    """For each node the smallest one, itself included, from which links lead to it."""
    links = keep_partitioned(links.repartition("src"))
    labels = written(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("root", F.col("id")))
    changed = labels
    while not changed.isEmpty():
        offers = (links.join(changed.withColumnRenamed("id", "src"), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.min("root").alias("offer")))
        labels = written(labels.select("id", "root").join(offers, "id", "left").select(
            "id", F.least("root", "offer").alias("root"), F.coalesce(F.col("offer") < F.col("root"), F.lit(False)).alias("new")))
        changed = labels.where("new").select("id", "root")
    return labels.select("id", "root")


def cyclic_groups(links: DataFrame) -> DataFrame:
    """Nodes that lie on cycles, with the smallest node of their group.

    A group's nodes all reach each other (strongly connected); nodes on no cycle are
    absent.  Each round labels every node with the smallest one that reaches it; those
    that lead back to it are a group.  Links between different labels lie on no cycle,
    so all that is left of each label is searched again, side by side.
    """
    groups: DataFrame | None = None
    links = links_between_cycles(links)
    while not links.isEmpty():
        labels = _least_reaching(links)
        inside = (links.join(labels.select(F.col("id").alias("src"), "root"), "src")
                  .join(labels.select(F.col("id").alias("dst"), "root"), ["dst", "root"]).select("src", "dst", "root"))
        inside = keep_partitioned(inside.repartition("dst"))
        found = level = written(labels.where(F.col("id") == F.col("root")))
        while not level.isEmpty():
            back = inside.join(level.withColumnRenamed("id", "dst"), ["dst", "root"]).select(F.col("src").alias("id"), "root").distinct()
            level = written(back.join(found, ["id", "root"], "left_anti"))
            found = written(found.unionByName(level))
        # A label's own node may be on no cycle and only lead to some.
        loops = inside.join(found.select(F.col("id").alias("src")), "src", "left_semi").join(
            found.select(F.col("id").alias("dst")), "dst", "left_semi")
        found = found.join(loops.select(F.col("src").alias("id")).distinct(), "id", "left_semi")
        groups = written(found if groups is None else groups.unionByName(found))
        gone = groups.select("id")
        links = links_between_cycles(inside.join(gone.withColumnRenamed("id", "src"), "src", "left_anti")
                                     .join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti"))
    return groups if groups is not None else links.select(F.col("src").alias("id"), F.col("dst").alias("root"))


def layers(links: DataFrame) -> DataFrame:
    """For each node that leads on, how many links the longest path from it has.

    The links must have no cycle.  Each pass finds the nodes with a path one link
    longer, so there are as many passes as the longest path has links.  Nodes that
    lead nowhere are absent.
    """
    links = keep_partitioned(links.select("src", "dst").repartition("dst").distinct())
    level, depth, found = written(links.select(F.col("src").alias("id")).distinct()), 1, None
    while not level.isEmpty():
        now = level.withColumn("layer", F.lit(depth))
        found = now if found is None else written(
            found.unionByName(now).groupBy("id").agg(F.max("layer").alias("layer")))
        level = written(links.join(level.withColumnRenamed("id", "dst"), "dst", "left_semi").select(F.col("src").alias("id")).distinct())
        depth += 1
    return found if found is not None else level.withColumn("layer", F.lit(0))
