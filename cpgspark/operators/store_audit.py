"""Compare the stored graph and metadata with a fresh build, item by item.

Every difference is a finding of its own, so that a store can be mended from the list;
the report per file counts them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgspark.operators.extract import CpgBuild

NODE_VALUES = ("file_path", "node_type", "name", "line_start", "line_end", "col_start", "col_end")
EDGE_KEY = ("edge_id", "edge_type", "source_node_id", "target_node_id")
METADATA_VALUES = ("file_hash", "language", "loc", "num_nodes", "num_edges")
FINDINGS = ("missing_nodes", "changed_nodes", "extra_nodes", "missing_edges", "extra_edges")


def audited_files(build: CpgBuild, selected: DataFrame, stores: list[DataFrame]) -> DataFrame:
    """The files that parse, and those in a store that are no longer among the ``selected``
    ones.  What is stored of a file that fails to parse is rightly an earlier state."""
    stored = reduce(DataFrame.unionByName, [table.select("file_path") for table in stores])
    left_over = stored.where(F.col("file_path") != "").distinct().join(selected.select("file_path"), "file_path", "left_anti")
    return build.file_metadata.select("file_path").unionByName(left_over)


def _finding(name: str, rows: DataFrame, key: str) -> DataFrame:
    ends = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in EDGE_KEY[1:]]
    return rows.select("file_path", F.lit(name).alias("finding"), F.col(key).alias("id"), *ends).distinct()


def findings(build: CpgBuild, files: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each missing, changed or extra node and edge of ``files``.

    An item is missing when no file has it in the store, and extra when it is stored under a
    file that doesn't have it.
    """
    values = lambda: F.struct(*NODE_VALUES)
    true_nodes = build.nodes.select("file_path", "node_id", values().alias("true"))
    compared = true_nodes.join(nodes.select("node_id", values().alias("stored")), "node_id", "left")
    true_edges = build.edges.select("file_path", *EDGE_KEY).distinct()
    of_files = lambda stored: stored.join(files, "file_path", "left_semi")
    return reduce(DataFrame.unionByName, [
        _finding("missing_nodes", compared.where(F.col("stored").isNull()), "node_id"),
        _finding("changed_nodes", compared.where(F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("true"))), "node_id"),
        _finding("extra_nodes", of_files(nodes.select("file_path", "node_id")).join(true_nodes, ["file_path", "node_id"], "left_anti"), "node_id"),
        _finding("missing_edges", true_edges.join(edges.select(*EDGE_KEY), list(EDGE_KEY), "left_anti"), "edge_id"),
        _finding("extra_edges", of_files(edges.select("file_path", *EDGE_KEY)).join(true_edges, ["file_path", *EDGE_KEY], "left_anti"), "edge_id"),
    ])


def audit_report(build: CpgBuild, files: DataFrame, found: DataFrame, file_state: DataFrame) -> DataFrame:
    """Per file, how many findings of each kind there are and whether its metadata is right."""
    counts = found.groupBy("file_path").agg(*[F.count_if(F.col("finding") == name).alias(name) for name in FINDINGS])
    values = F.struct(*METADATA_VALUES)
    fresh = build.file_metadata.select("file_path", values.alias("fresh"))
    # One row a file, its own values if any of its rows has them.
    stored = (file_state.select("file_path", values.alias("stored")).join(fresh, "file_path", "left")
              .groupBy("file_path").agg(F.bool_and(F.col("stored").eqNullSafe(F.col("fresh"))).alias("same")))
    metadata = (F.when(F.col("fresh").isNotNull() & F.col("same").isNull(), "missing")
                .when(F.col("fresh").isNull() & F.col("same").isNotNull(), "extra")
                .when(~F.col("same"), "differs").otherwise("matches"))
    return (files.join(counts, "file_path", "left").join(fresh, "file_path", "left").join(stored, "file_path", "left")
            .select("file_path", *[F.coalesce(name, F.lit(0)).alias(name) for name in FINDINGS], metadata.alias("metadata")))
