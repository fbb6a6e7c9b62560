"""The audit of both stores against a plain comparison, and a fresh store without findings."""

from __future__ import annotations

import os
from collections import Counter

from cpgspark.operators.incremental import reparse_patch
from cpgspark.operators.store_audit import EDGE_KEY, METADATA_VALUES, NODE_VALUES
from cpgspark.plans import extraction, stores
from tests.helpers import rows_of


def key(row, columns):
    return tuple(row[c] for c in columns)


def plain_audit(build, selected, nodes, edges, state):
    true_nodes = {n["node_id"]: n for n in rows_of(build.nodes)}
    true_edges = {key(e, EDGE_KEY): e["file_path"] for e in rows_of(build.edges)}
    metadata = {m["file_path"]: key(m, METADATA_VALUES) for m in rows_of(build.file_metadata)}
    stored_state = {m["file_path"]: key(m, METADATA_VALUES) for m in state}
    files = set(metadata) | {r["file_path"] for r in [*nodes, *edges, *state] if r["file_path"] and r["file_path"] not in selected}
    found = Counter()
    stored_nodes = {n["node_id"]: n for n in nodes}
    for node_id, node in true_nodes.items():
        if node_id not in stored_nodes:
            found[node["file_path"], "missing_nodes"] += 1
        elif key(node, NODE_VALUES) != key(stored_nodes[node_id], NODE_VALUES):
            found[node["file_path"], "changed_nodes"] += 1
    for node in stored_nodes.values():
        if node["node_id"] not in true_nodes or true_nodes[node["node_id"]]["file_path"] != node["file_path"]:
            found[node["file_path"], "extra_nodes"] += 1
    stored_edges = {key(e, EDGE_KEY) for e in edges}
    for edge, path in true_edges.items():
        found[path, "missing_edges"] += edge not in stored_edges
    for path, edge in {(e["file_path"], key(e, EDGE_KEY)) for e in edges}:
        found[path, "extra_edges"] += true_edges.get(edge) != path

    def outcome(path):
        if path in metadata and path in stored_state:
            return "matches" if metadata[path] == stored_state[path] else "differs"
        return "missing" if path in metadata else "extra" if path in stored_state else "matches"
    names = ("missing_nodes", "changed_nodes", "extra_nodes", "missing_edges", "extra_edges")
    return {(path, *[found[path, name] for name in names], outcome(path)) for path in files}


def test_against_a_plain_comparison(spark, data_root, work_dir):
    folder = os.path.join(data_root, "sf0.01")
    report = stores.audit_stores(spark, folder, findings_dir=f"{work_dir}/findings")
    rows = [tuple(r) for r in report.collect()]
    build = extraction.build_for_commit(spark, folder)
    selected = {r["file_path"] for r in rows_of(extraction.filter_sources(spark, folder).select("file_path"))}
    tables = [rows_of(read(spark, folder)) for read in (stores._nodes, stores._edges, stores._state)]
    assert len(rows) == len(set(rows)) and set(rows) == plain_audit(build, selected, *tables)
    assert spark.read.parquet(f"{work_dir}/findings").count() == sum(sum(r[1:6]) for r in rows) > 0


def test_fresh_stores_match(spark, small_dir, work_dir):
    for name, rows in reparse_patch(extraction.build_for_commit(spark, small_dir), "2026-03-05T00:00:00Z").items():
        rows.write.parquet(f"{work_dir}/{name}.parquet")
    os.symlink(os.path.join(small_dir, "source_files.parquet"), f"{work_dir}/source_files.parquet")
    rows = [tuple(r) for r in stores.audit_stores(spark, work_dir).collect()]
    assert rows and all(r[1:] == (0, 0, 0, 0, 0, "matches") for r in rows)
