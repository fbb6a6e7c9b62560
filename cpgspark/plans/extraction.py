"""Source selection and graph extraction jobs over ``source_files``.

Every job takes the commit to build (default: the corpus base commit) and
reads only ``source_files``.  A build parses each file once: its syntax rows
are checkpointed and every output (nodes, edges, metadata, errors) reads them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.operators import imports, revisions, taint
from cpgspark.operators.extract import EDGE_COLUMNS, NODE_COLUMNS, CpgBuild, file_outcomes
from cpgspark.session import new_work_dir
from cpgspark.sources import discovery
from cpgspark.sources.tables import read_table

BASE_COMMIT = "a41c9e2"
LATER_COMMIT = "5d07b3f"
EDGE_OUT = EDGE_COLUMNS


def _sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_files")


def selected_sources(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return discovery.filter_sources(_sources(spark, tables_dir), commit)


def decoded_sources(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    """Selected files at ``commit`` decoded, tagged with the commit."""
    return (discovery.decode_sources(selected_sources(spark, tables_dir, commit))
            .withColumn("repo_commit", F.lit(commit)))


def build_for_commit(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> CpgBuild:
    return CpgBuild(decoded_sources(spark, tables_dir, commit))


# ------------------------------------------------------------------ sources
def scan_sources(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return discovery.scan_sources(_sources(spark, tables_dir), commit)


def filter_sources(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return selected_sources(spark, tables_dir, commit)


def limit_sources(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT,
                  n: int = 30) -> DataFrame:
    return discovery.limit_sources(_sources(spark, tables_dir), commit, n)


def decode_sources(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return decoded_sources(spark, tables_dir, commit).select("file_path", "text", "error_type")


def discovery_counts(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return discovery.discovery_counts(_sources(spark, tables_dir), commit)


def files_by_top_dir(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return discovery.files_by_top_dir(_sources(spark, tables_dir), commit)


# --------------------------------------------------------------- extraction
def cpg_nodes(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return build_for_commit(spark, tables_dir, commit).nodes.select(*NODE_COLUMNS)


def ast_edges(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return build_for_commit(spark, tables_dir, commit).ast_edges.select(*EDGE_OUT)


def cfg_edges(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return build_for_commit(spark, tables_dir, commit).cfg_edges.select(*EDGE_OUT)


def dfg_edges(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return build_for_commit(spark, tables_dir, commit).dfg_edges.select(*EDGE_OUT)


def function_index(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return build_for_commit(spark, tables_dir, commit).function_index.select(
        "file_path", "name", "node_id")


def call_edges(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return build_for_commit(spark, tables_dir, commit).call_edges.select(*EDGE_OUT)


def file_metadata(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return build_for_commit(spark, tables_dir, commit).file_metadata.drop("repo_commit")


def parse_errors(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return build_for_commit(spark, tables_dir, commit).parse_errors.select(
        "file_path", "error_type", "error_message", "stack_trace")


def run_summary(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT) -> DataFrame:
    return build_for_commit(spark, tables_dir, commit).run_summary


def write_build(build: CpgBuild, out_dir: str) -> dict[str, str]:
    """Write nodes, edges, metadata and errors of a build under ``out_dir``.

    All four read the build's checkpointed syntax rows, so each file is parsed
    once, and edges are counted from their written table.  Edges are partitioned
    on disk by type, so readers of one kind prune the others.  Returns the folder
    of each table.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("nodes", "edges", "metadata", "errors")}
    build.nodes.write.mode("overwrite").parquet(paths["nodes"])
    build.edges.write.mode("overwrite").partitionBy("edge_type").parquet(paths["edges"])
    build.edges = build.edges.sparkSession.read.schema(build.edges.schema).parquet(paths["edges"])
    build.file_metadata.write.mode("overwrite").parquet(paths["metadata"])
    build.parse_errors.write.mode("overwrite").parquet(paths["errors"])
    return paths


def build_cpg(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT,
              out_dir: str | None = None) -> DataFrame:
    """Build the graph of one commit, write its four tables, report per file.

    The outcome rows are read back from the written metadata and error
    tables, so reporting does not parse anything again.
    """
    build = build_for_commit(spark, tables_dir, commit)
    out_dir = out_dir or new_work_dir(spark, "build_cpg")
    paths = write_build(build, out_dir)
    return file_outcomes(spark.read.parquet(paths["metadata"]), spark.read.parquet(paths["errors"])).drop("repo_commit")


def file_graph_delta(spark: SparkSession, tables_dir: str, old: str = BASE_COMMIT,
                     new: str = LATER_COMMIT) -> DataFrame:
    """How each file of a new commit changed its graph against an old commit.

    Both commits are built in one pass (rows are keyed by commit and path, so
    one parse covers both).  One row per file selected at ``new``: status
    'added' (not at ``old``), 'changed' or 'same' (by content hash), and line,
    node and edge-event counts at each commit (null when absent or when the
    file fails to parse) with their differences.  A commit's table may list
    only the files it touched, so files missing from ``new`` are not reported.
    """
    sources = _sources(spark, tables_dir)
    both = (discovery.filter_sources(sources, old).withColumn("repo_commit", F.lit(old))
            .unionByName(discovery.filter_sources(sources, new).withColumn("repo_commit", F.lit(new))))
    build = CpgBuild(discovery.decode_sources(both))
    per_file = build.file_metadata.groupBy("file_path").agg(
        *[F.max(F.when(F.col("repo_commit") == c, F.col(m))).alias(f"{m}_{tag}")
          for c, tag in ((old, "old"), (new, "new"))
          for m in ("file_hash", "loc", "num_nodes", "num_edges")])
    present = both.groupBy("file_path").agg(
        F.max(F.col("repo_commit") == old).alias("in_old"),
        F.max(F.col("repo_commit") == new).alias("in_new")).where(F.col("in_new"))
    c = F.col
    status = (F.when(~c("in_old"), "added")
              .when(c("file_hash_old").eqNullSafe(c("file_hash_new")), "same").otherwise("changed"))
    return (present.join(per_file, "file_path", "left")
            .select("file_path", status.alias("status"),
                    "loc_old", "loc_new", (c("loc_new") - c("loc_old")).alias("loc_delta"),
                    "num_nodes_old", "num_nodes_new",
                    (c("num_nodes_new") - c("num_nodes_old")).alias("nodes_delta"),
                    "num_edges_old", "num_edges_new",
                    (c("num_edges_new") - c("num_edges_old")).alias("edges_delta")))


# ----------------------------------------------------------------- analyses
def taint_paths(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT,
                sources: Sequence[str] = taint.SOURCES, sinks: Sequence[str] = taint.SINKS) -> DataFrame:
    """Sensitive calls that values from external input can reach."""
    return taint.taint_paths(build_for_commit(spark, tables_dir, commit), sources, sinks)


def build_for_commits(spark: SparkSession, tables_dir: str, *commits: str) -> CpgBuild:
    """One build of several commits; its rows are told apart by ``repo_commit``."""
    return CpgBuild(reduce(DataFrame.unionByName, [decoded_sources(spark, tables_dir, commit) for commit in dict.fromkeys(commits)]))


def change_impact(spark: SparkSession, tables_dir: str, old: str = BASE_COMMIT, new: str = LATER_COMMIT) -> DataFrame:
    """Functions that a commit changes, and all functions that call them."""
    return revisions.change_impact(build_for_commits(spark, tables_dir, old, new), old, new)


def id_stability(spark: SparkSession, tables_dir: str, old: str = BASE_COMMIT, new: str = LATER_COMMIT) -> DataFrame:
    """Definitions whose node ID did not survive an edit."""
    return revisions.id_stability(build_for_commits(spark, tables_dir, old, new), old, new)


# ------------------------------------------------------------------ imports
def import_graph(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT,
                 roots: Sequence[str] = imports.SOURCE_ROOTS) -> DataFrame:
    """The repository file or outside module behind every import of the built files."""
    return imports.import_graph(build_for_commit(spark, tables_dir, commit), scan_sources(spark, tables_dir, commit), roots)


def cross_file_calls(spark: SparkSession, tables_dir: str, commit: str = BASE_COMMIT,
                     roots: Sequence[str] = imports.SOURCE_ROOTS) -> DataFrame:
    """Calls of functions in other files.  Excluded files are parsed too, since
    ``__init__.py`` files pass names on, but their calls and functions don't count."""
    found = discovery.is_python_source(F.col("file_path")) & (F.col("repo_commit") == commit)
    sources = _sources(spark, tables_dir).where(found).select("repo_commit", "file_path", "content").distinct()
    return imports.cross_file_calls(CpgBuild(discovery.decode_sources(sources)), sources.select("file_path"),
                                    ~discovery.is_excluded(F.col("file_path")), roots)
