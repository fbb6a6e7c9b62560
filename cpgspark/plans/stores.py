"""Jobs over the graph store (graph_nodes, graph_edges) and the metadata
store (file_state), including audits against the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cpgspark.operators import audit, graph_algos, graph_queries as Q, metadata_queries as M
from cpgspark.operators import incremental, similarity, store_audit
from cpgspark.plans.extraction import BASE_COMMIT, LATER_COMMIT, build_for_commit, decoded_sources, \
    selected_sources
from cpgspark.session import checkpoint_root, new_work_dir, written
from cpgspark.sources.tables import read_table


def _nodes(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "graph_nodes")


def _edges(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "graph_edges")


def _state(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "file_state")


# -------------------------------------------------------------- graph store
def graph_totals(spark, d):
    return Q.graph_totals(_nodes(spark, d), _edges(spark, d))


def edge_type_counts(spark, d):
    return Q.edge_type_counts(_edges(spark, d))


def node_labels(spark, d):
    return Q.node_labels(_nodes(spark, d))


def node_type_profile(spark, d):
    return Q.node_type_profile(_nodes(spark, d))


def named_nodes(spark, d, n: int | None = None):
    return Q.named_nodes(_nodes(spark, d), n)


def find_nodes(spark, d, name: str | None = None, node_type: str | None = None,
               file_path: str | None = None):
    return Q.find_nodes(_nodes(spark, d), name, node_type, file_path)


def triplets(spark, d, n: int | None = None):
    return Q.triplets(_nodes(spark, d), _edges(spark, d), n)


def named_triplets(spark, d, n: int | None = None):
    return Q.named_triplets(_nodes(spark, d), _edges(spark, d), n)


def class_methods(spark, d, n: int | None = None):
    return Q.class_methods(_nodes(spark, d), _edges(spark, d), n)


def dfg_paths(spark, d, n: int | None = None):
    return Q.dfg_paths(_nodes(spark, d), _edges(spark, d), n)


def call_paths(spark, d, n: int | None = None):
    return Q.call_paths(_nodes(spark, d), _edges(spark, d), n)


def duplicate_node_ids(spark, d):
    return Q.duplicate_node_ids(_nodes(spark, d))


def ingested_files(spark, d):
    return Q.ingested_files(_nodes(spark, d))


def node_rich_files(spark, d, k: int = 10):
    return Q.node_rich_files(_nodes(spark, d), _edges(spark, d), k)


def caller_callee(spark, d):
    return Q.caller_callee(_nodes(spark, d), _edges(spark, d))


def dangling_edges(spark, d):
    return Q.dangling_edges(_nodes(spark, d), _edges(spark, d))


def class_sizes(spark, d):
    return Q.class_sizes(_nodes(spark, d), _edges(spark, d))


def call_fan_in(spark, d):
    return Q.call_fan_in(_nodes(spark, d), _edges(spark, d))


def commit_coverage(spark, d):
    return Q.commit_coverage(_nodes(spark, d), _edges(spark, d), _state(spark, d))


def store_reconciliation(spark, d):
    return Q.store_reconciliation(_nodes(spark, d), _state(spark, d))


def collect_stale(spark, d):
    return Q.collect_stale(_nodes(spark, d), _edges(spark, d), _state(spark, d))


def approx_name_cardinality(spark, d):
    return similarity.approx_name_cardinality(_nodes(spark, d))


# ------------------------------------------------------------ graph algorithms
def function_complexity(spark, d):
    return graph_algos.function_complexity(_nodes(spark, d), _edges(spark, d))


def call_reachability(spark, d):
    return graph_algos.call_reachability(_nodes(spark, d), _edges(spark, d))


def recursive_functions(spark, d):
    return graph_algos.recursive_functions(_nodes(spark, d), _edges(spark, d))


def call_layers(spark, d):
    return graph_algos.call_layers(_nodes(spark, d), _edges(spark, d))


def call_graph_components(spark, d, members_dir: str | None = None):
    """One row per component.  Its members are written to ``members_dir``, by default a new
    folder under the shared work folder: one row per function with its component_id."""
    members, calls = graph_algos.call_component_members(_nodes(spark, d), _edges(spark, d))
    members_dir = members_dir or new_work_dir(spark, "call-components")
    members.write.mode("overwrite").parquet(members_dir)
    return graph_algos.call_components(spark.read.parquet(members_dir), calls)


def unreachable_functions(spark, d):
    return graph_algos.unreachable_functions(_nodes(spark, d), _edges(spark, d))


def subtree_sizes(spark, d):
    return graph_algos.subtree_sizes(_nodes(spark, d), _edges(spark, d))


def node_depths(spark, d):
    return graph_algos.node_depths(_nodes(spark, d), _edges(spark, d))


def dfg_reachability(spark, d):
    return graph_algos.dfg_reachability(_edges(spark, d))


# ------------------------------------------------------------ metadata store
def metadata_overview(spark, d):
    return M.metadata_overview(_state(spark, d))


def metadata_lookup(spark, d, path: str):
    return M.metadata_lookup(spark, _state(spark, d), path)


def duplicate_files(spark, d):
    return M.duplicate_files(_state(spark, d))


def metadata_quality(spark, d):
    return M.metadata_quality(_state(spark, d))


def metadata_stats(spark, d):
    return M.metadata_stats(_state(spark, d))


def top_files(spark, d, k: int = 10):
    return M.top_files(_state(spark, d), k)


def loc_percentiles(spark, d):
    return M.loc_percentiles(_state(spark, d))


# ------------------------------------------------------- sources vs. stores
def source_symbols(spark, d, commit: str = BASE_COMMIT):
    return audit.source_symbols(selected_sources(spark, d, commit))


def symbol_diff(spark, d, commit: str = BASE_COMMIT):
    compared = audit.compared_files(source_symbols(spark, d, commit), _nodes(spark, d))
    return audit.symbol_diff(compared)


def audit_accuracy(spark, d, commit: str = BASE_COMMIT, diff_dir: str | None = None):
    """Match summary.  The per-file comparison is checkpointed once (so the
    sources are parsed once), its differences are written to ``diff_dir`` (a
    new folder under the shared work folder by default), and the summary is
    aggregated from the same comparison."""
    compared = audit.compared_files(source_symbols(spark, d, commit), _nodes(spark, d))
    checkpoint_root(spark)
    compared = compared.checkpoint(eager=True)
    audit.symbol_diff(compared).write.mode("overwrite").parquet(
        diff_dir or new_work_dir(spark, "symbol_diff"))
    return audit.audit_summary(compared)


def audit_stores(spark, d, commit: str = BASE_COMMIT, findings_dir: str | None = None):
    """What is missing, changed or left over in the stores, per file, against a fresh build.
    Each such node and edge is written to ``findings_dir``, a new folder (by default one under
    the shared work folder)."""
    build = build_for_commit(spark, d, commit).store_edges()
    nodes, edges, state = _nodes(spark, d), _edges(spark, d), _state(spark, d)
    files = written(store_audit.audited_files(build, selected_sources(spark, d, commit), [nodes, edges, state]))
    findings_dir = findings_dir or new_work_dir(spark, "audit_stores")
    store_audit.findings(build, files, nodes, edges).write.parquet(findings_dir)
    return store_audit.audit_report(build, files, spark.read.parquet(findings_dir), state)


def identical_files(spark, d, commit: str = BASE_COMMIT):
    return similarity.identical_files(decoded_sources(spark, d, commit))


def file_copy_groups(spark, d, commit: str = BASE_COMMIT):
    return similarity.file_copy_groups(decoded_sources(spark, d, commit))


def copy_clusters(spark, d, commit: str = BASE_COMMIT):
    return similarity.copy_clusters(decoded_sources(spark, d, commit))


def near_duplicate_files(spark, d, commit: str = BASE_COMMIT):
    return similarity.near_duplicate_files(decoded_sources(spark, d, commit))


def changed_files(spark, d, commit: str = LATER_COMMIT):
    return incremental.changed_files(decoded_sources(spark, d, commit), _state(spark, d))


def tombstones(spark, d, commit: str = LATER_COMMIT):
    return incremental.tombstones(build_for_commit(spark, d, commit), _nodes(spark, d), _edges(spark, d))
