"""Incremental jobs and the source audit over a small two-commit corpus."""

from __future__ import annotations

import hashlib
import os

import pytest

from cpgspark.plans import events, extraction, stores
from cpgspark.schemas import FILE_STATE, GRAPH_EDGES, GRAPH_NODES, SOURCE_FILES
from tests.helpers import build_from_texts, rows_of

BASE = "def f(x):\n    return x\n\n\nclass K:\n    def m(self):\n        return f(1)\n"
ADDED = BASE + "\n\ndef new_function():\n    return 42\n"
REMOVED = "def f(x):\n    return x\n"


@pytest.fixture
def corpus(spark, tmp_path):
    """A made-up corpus: three files at c0, two of them edited at c1, one new."""
    folder = str(tmp_path)
    files = [("c0", "a.py", BASE), ("c0", "b.py", BASE), ("c0", "same.py", REMOVED),
             ("c1", "a.py", ADDED), ("c1", "b.py", REMOVED), ("c1", "same.py", REMOVED),
             ("c1", "fresh.py", "x = 1\n")]
    spark.createDataFrame([(c, p, bytearray(t.encode()), None) for c, p, t in files],
                          SOURCE_FILES).write.parquet(os.path.join(folder, "source_files.parquet"))
    # The stores hold the c0 graph of every file, as a build at c0 writes it.
    build = build_from_texts(spark, {p: t for c, p, t in files if c == "c0"}, commit="c0")
    nodes = build.nodes.selectExpr(
        "node_id", "array_sort(array('CPGNode', node_type)) AS labels", "node_type", "name",
        "file_path", "line_start", "line_end", "col_start", "col_end", "CAST(NULL AS STRING) AS repo",
        "repo_commit", "'v1' AS schema_version", "'t' AS event_timestamp")
    spark.createDataFrame(nodes.collect(), GRAPH_NODES).write.parquet(os.path.join(folder, "graph_nodes.parquet"))
    edges = build.edges.selectExpr("edge_id", "edge_type", "source_node_id", "target_node_id",
                                   "dfg_variable", "file_path", "repo_commit", "'v1'", "'t'")
    spark.createDataFrame(edges.dropDuplicates(["edge_id"]).collect(), GRAPH_EDGES).write.parquet(
        os.path.join(folder, "graph_edges.parquet"))
    meta = build.file_metadata.selectExpr("file_path", "file_hash", "language", "loc", "num_nodes",
                                          "num_edges", "CAST(NULL AS STRING)", "repo_commit", "'v1'", "'t'")
    spark.createDataFrame(meta.collect(), FILE_STATE).write.parquet(os.path.join(folder, "file_state.parquet"))
    return folder


def test_changed_files(spark, corpus):
    got = {r["file_path"]: r for r in rows_of(stores.changed_files(spark, corpus, commit="c1"))}
    assert {p: r["status"] for p, r in got.items()} == {
        "a.py": "modified", "b.py": "modified", "same.py": "unchanged", "fresh.py": "added"}
    assert got["a.py"]["new_hash"] == hashlib.sha256(ADDED.encode()).hexdigest()


def test_tombstones_and_graph_delta(spark, corpus):
    dead = rows_of(stores.tombstones(spark, corpus, commit="c1"))
    by_file = {}
    for r in dead:
        by_file.setdefault((r["file_path"], r["kind"]), 0)
        by_file[(r["file_path"], r["kind"])] += 1
    # Appending a function keeps every old node; cutting b.py down to f removes K and m.
    assert ("a.py", "node") not in by_file
    assert by_file[("b.py", "node")] == 4  # class K, method m, its return and its call
    delta = {r["file_path"]: r for r in rows_of(extraction.file_graph_delta(spark, corpus, "c0", "c1"))}
    assert delta["a.py"]["status"] == "changed"
    assert (delta["a.py"]["loc_delta"], delta["a.py"]["nodes_delta"], delta["a.py"]["edges_delta"]) == (4, 2, 3)
    assert delta["same.py"]["status"] == "same" and delta["same.py"]["nodes_delta"] == 0
    assert delta["fresh.py"]["status"] == "added" and delta["fresh.py"]["num_nodes_old"] is None


def test_reparse_writes_only_what_changed(spark, corpus, work_dir):
    out = os.path.join(work_dir, "patch")
    report = {r["file_path"]: r for r in rows_of(events.incremental_reparse(spark, corpus, "c1", "t2", out_dir=out))}
    assert report["same.py"]["status"] == "unchanged" and report["same.py"]["num_nodes"] is None
    assert report["b.py"]["deleted_nodes"] == 4 and report["a.py"]["deleted_nodes"] == 0
    for table in ("graph_nodes", "graph_edges", "file_state"):
        written = {r["file_path"] for r in rows_of(spark.read.parquet(f"{out}/{table}").select("file_path").distinct())}
        assert written <= {"a.py", "b.py", "fresh.py"}
    # With the patch applied, the stores hold the graph of the new commit.
    after = events.stores_after(spark, corpus, out)
    build = extraction.build_for_commit(spark, corpus, "c1")
    ids = lambda df, col: sorted(r[col] for r in rows_of(df.select(col)))
    assert ids(after["graph_nodes"], "node_id") == ids(build.nodes, "node_id")
    assert ids(after["graph_edges"], "edge_id") == ids(build.edges.dropDuplicates(["edge_id"]), "edge_id")
    assert {r["file_path"]: r["num_edges"] for r in rows_of(after["file_state"])} == \
        {r["file_path"]: r["num_edges"] for r in rows_of(build.file_metadata)}


def test_build_writes_tables_that_agree_with_its_report(spark, corpus, work_dir):
    out = os.path.join(work_dir, "build")
    # Deliberately broken source, made up for the test.
    broken = spark.createDataFrame([("c1", "bad.py", bytearray(b"def ("), None), ("c1", "raw.py", bytearray(b"\xff"), None)], SOURCE_FILES)
    broken.write.mode("append").parquet(os.path.join(corpus, "source_files.parquet"))
    report = {r["file_path"]: r for r in rows_of(extraction.build_cpg(spark, corpus, "c1", out))}
    assert {p: r["status"] for p, r in report.items()} == {
        "a.py": "parsed", "b.py": "parsed", "same.py": "parsed", "fresh.py": "parsed", "bad.py": "error", "raw.py": "error"}
    assert report["a.py"]["loc"] == ADDED.count("\n")
    for table in ("nodes", "edges"):
        counts = {r["file_path"]: r["count"] for r in rows_of(spark.read.parquet(f"{out}/{table}").groupBy("file_path").count())}
        assert {p: n for p, n in ((p, r[f"num_{table}"]) for p, r in report.items()) if n} == counts


def test_publishing_twice_returns_each_run_and_never_reuses_offsets(spark, corpus, work_dir):
    out = os.path.join(work_dir, "topics")
    first = events.publish_cpg_events(spark, corpus, "c0", "t1", out_dir=out).count()
    second = events.publish_cpg_events(spark, corpus, "c0", "t2", out_dir=out)
    assert first > 0 and second.count() == first
    assert second.where("value NOT LIKE '%\"event_timestamp\":\"t2\"%'").count() == 0
    assert spark.read.parquet(out).select("topic", "partition", "offset").distinct().count() == 2 * first


def test_audit_matches_a_faithful_store(spark, corpus):
    summary = rows_of(stores.audit_accuracy(spark, corpus, commit="c0"))[0]
    assert summary["files_checked"] == 3 and summary["files_matched"] == 3
    assert summary["function_match_rate"] == 100.0 and summary["class_match_rate"] == 100.0
    assert rows_of(stores.symbol_diff(spark, corpus, commit="c0")) == []
    diff = {r["file_path"]: r for r in rows_of(stores.symbol_diff(spark, corpus, commit="c1"))}
    assert diff["a.py"]["missing_functions"] == ["new_function"]
    assert diff["b.py"]["extra_classes"] == ["K"] and diff["b.py"]["extra_functions"] == ["m"]
