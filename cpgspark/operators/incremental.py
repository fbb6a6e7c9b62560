"""Incremental maintenance: changed files, vanished graph items, re-parse.

A new commit is compared with the metadata store by content hash; only
added or modified files are parsed again.  Nodes of a re-parsed file that
its new graph no longer has, edges whose ID it no longer produces, and every
edge touching a deleted node become tombstones.  All steps are anti-joins
and equi-joins keyed by file path or ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgspark.functions.text import content_hash
from cpgspark.operators.extract import CpgBuild
from cpgspark.operators.state import EDGE_COLUMNS, NODE_COLUMNS, NODE_LABEL

EDGE_IDENTITY = ["source_node_id", "edge_type", "edge_id", "target_node_id"]


def changed_files(decoded: DataFrame, file_state: DataFrame) -> DataFrame:
    """Status of each selected file against the stored hash."""
    new = decoded.select("file_path", F.when(F.col("text").isNotNull(),
                                             content_hash(F.col("text"))).alias("new_hash"))
    old = file_state.select("file_path", F.col("file_hash").alias("old_hash"),
                            F.lit(True).alias("_stored"))
    status = (F.when(F.col("new_hash").isNull(), "error")
              .when(F.col("_stored").isNull(), "added")
              .when(F.col("old_hash") == F.col("new_hash"), "unchanged")
              .otherwise("modified"))
    return (new.join(old, "file_path", "left")
            .select("file_path", "old_hash", "new_hash", status.alias("status")))


def tombstones(build: CpgBuild, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Stored nodes and edges that vanished from re-parsed files."""
    reparsed = build.file_metadata.select("file_path")
    new_nodes = build.nodes.select("file_path", "node_id")
    new_edges = build.edges.select("file_path", "edge_id")
    dead_nodes = (nodes.select("node_id", "file_path").join(reparsed, "file_path", "left_semi")
                  .join(new_nodes, ["file_path", "node_id"], "left_anti"))
    dead_by_file = (edges.select("edge_id", "file_path").join(reparsed, "file_path", "left_semi")
                    .join(new_edges, ["file_path", "edge_id"], "left_anti"))
    ends = edges.select("edge_id", "file_path",
                        F.explode(F.array("source_node_id", "target_node_id")).alias("node_id"))
    dead_by_node = ends.join(dead_nodes.select("node_id"), "node_id", "left_semi").select(
        "edge_id", "file_path")
    dead_edges = dead_by_file.unionByName(dead_by_node).dropDuplicates(["edge_id"])
    return (dead_nodes.select(F.lit("node").alias("kind"), F.col("node_id").alias("id"), "file_path")
            .unionByName(dead_edges.select(F.lit("edge").alias("kind"), F.col("edge_id").alias("id"),
                                           "file_path")))


def reparse_patch(build: CpgBuild, run_time: str, repo: str | None = None) -> dict[str, DataFrame]:
    """The store rows of the re-parsed files, by store: graph_nodes, graph_edges, file_state."""
    envelope = [F.lit("v1").alias("schema_version"), F.lit(run_time).alias("event_timestamp")]
    of_repo = F.lit(repo).cast("string").alias("repo")
    labels = F.array_sort(F.array(F.lit(NODE_LABEL), F.col("node_type"))).alias("labels")
    return {
        "graph_nodes": build.nodes.select("*", labels, of_repo, *envelope).select(*NODE_COLUMNS),
        "graph_edges": build.edges.dropDuplicates(EDGE_IDENTITY).select("*", *envelope).select(*EDGE_COLUMNS),
        "file_state": build.file_metadata.select(
            "file_path", "file_hash", "language", "loc", "num_nodes", "num_edges", of_repo, "repo_commit", *envelope),
    }


def patched_stores(nodes: DataFrame, edges: DataFrame, file_state: DataFrame, patch: dict[str, DataFrame],
                   dead: DataFrame) -> dict[str, DataFrame]:
    """The stores as they read with a patch applied.

    Tombstoned rows are gone; nodes and metadata of the patch replace stored rows
    of the same ID or path; its edges count where no stored edge has their identity.
    """
    new_nodes, new_edges, new_state = (patch[name] for name in ("graph_nodes", "graph_edges", "file_state"))
    gone = {kind: dead.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id")) for kind in ("node", "edge")}
    kept_nodes = nodes.join(gone["node"].unionByName(new_nodes.select("node_id")), "node_id", "left_anti")
    kept_edges = edges.join(gone["edge"], "edge_id", "left_anti")
    fresh_edges = new_edges.join(kept_edges.select(*EDGE_IDENTITY), EDGE_IDENTITY, "left_anti")
    return {
        "graph_nodes": kept_nodes.select(*NODE_COLUMNS).unionByName(new_nodes),
        "graph_edges": kept_edges.select(*EDGE_COLUMNS).unionByName(fresh_edges.select(*EDGE_COLUMNS)),
        "file_state": file_state.join(new_state, "file_path", "left_anti").unionByName(new_state),
    }


# Expected-result SQL (DuckDB, tables as views under their own names) for
# changed_files at the later commit; tests compare the job with it.
CHANGED_FILES_SQL = """
WITH sel AS (
  SELECT DISTINCT file_path, content, string_split(file_path, '/') AS seg FROM source_files
  WHERE repo_commit = '5d07b3f' AND suffix(file_path, '.py') AND NOT list_contains(seg, '.git')
    AND NOT (starts_with(seg[-1], 'test_') OR suffix(seg[-1], '_test.py')
             OR seg[-1] IN ('setup.py', 'conftest.py', '__init__.py')
             OR list_has_any(seg[1:len(seg) - 1], ['test', 'tests']))),
h AS (SELECT file_path, sha256(regexp_replace(TRY(decode(content)), '\\r\\n?', chr(10), 'g')) AS new_hash
      FROM sel)
SELECT h.file_path, s.file_hash AS old_hash, h.new_hash,
  CASE WHEN h.new_hash IS NULL THEN 'error' WHEN s.file_path IS NULL THEN 'added'
       WHEN s.file_hash = h.new_hash THEN 'unchanged' ELSE 'modified' END AS status
FROM h LEFT JOIN file_state s ON s.file_path = h.file_path
"""
