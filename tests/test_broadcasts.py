"""Joins may broadcast a table for its measured size, never for an estimate."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import DataFrame

from cpgspark.operators.publish import encode_events
from cpgspark.plans import extraction, stores
from cpgspark.schemas import TABLE_SCHEMAS

SOURCE = "def load_row(key):\n    row = open(key)\n    print(row)\n    return row\n\n\ndef run(key):\n    return load_row(key)\n"


def planned(df: DataFrame) -> str:
    """The plan before anything has run, so all it knows of sizes are estimates."""
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def joins_without_broadcast(df: DataFrame) -> bool:
    plan = planned(df)
    return "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.fixture
def tables(spark, work_dir) -> str:
    """A folder of tables: one source file at two commits, and a stored call."""
    node = {"labels": ["CPGNode"], "file_path": "a/row.py", "line_start": 1}
    rows = {
        "source_files": [{"repo_commit": commit, "file_path": "a/row.py", "content": bytearray(SOURCE.encode())}
                         for commit in ("a41c9e2", "5d07b3f")],
        "graph_nodes": [node | {"node_id": "c", "node_type": "Call"}, node | {"node_id": "f", "node_type": "FunctionDef", "name": "f"}],
        "graph_edges": [{"edge_id": "e", "edge_type": "CALL", "source_node_id": "c", "target_node_id": "f", "file_path": "a/row.py"}],
        "file_state": [{"file_path": "a/row.py", "language": "python"}],
    }
    for name, found in rows.items():
        schema = TABLE_SCHEMAS[name]
        values = [tuple(row.get(column) for column in schema.fieldNames()) for row in found]
        spark.createDataFrame(values, schema).write.parquet(f"{work_dir}/{name}.parquet")
    return work_dir


def test_audit_of_the_stores(spark, tables):
    assert joins_without_broadcast(stores.audit_stores(spark, tables))


def test_graph_changes_between_commits(spark, tables):
    assert joins_without_broadcast(extraction.file_graph_delta(spark, tables))


def test_events_of_a_build(spark, tables):
    events = encode_events(extraction.build_for_commit(spark, tables), "2026-03-02T00:00:00+00:00")
    assert joins_without_broadcast(events)


def test_paths_of_untrusted_values(spark, tables):
    assert joins_without_broadcast(extraction.taint_paths(spark, tables))


def test_families_of_copies(spark, tables):
    assert joins_without_broadcast(stores.copy_clusters(spark, tables))


def test_metadata_of_files(spark, tables):
    assert joins_without_broadcast(extraction.file_metadata(spark, tables))


def test_stored_calls(spark, tables):
    assert joins_without_broadcast(stores.call_paths(spark, tables))
