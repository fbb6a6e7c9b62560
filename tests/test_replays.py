"""Parser runs and node label histories over replayed topics; all records are made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import duckdb
from cpgspark.plans.events import ingest_node_labels_history, topic_lag_by_file

START = datetime(2026, 3, 2, 12, 0, 0)
RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _records(spark, rows):
    return spark.createDataFrame(
        [(None if key is None else bytearray(key.encode()), bytearray(value.encode()), f"code.events.{topic}", 0, i,
          START + timedelta(seconds=at), 0) for i, (key, value, topic, at) in enumerate(rows)], RECORD)


def test_runs_part_at_long_gaps(spark, work_dir):
    rows = [("a.py", "", "nodes", 0), ("a.py", "", "edges", 59.5), ("a.py", "", "metadata", 119.5), ("a.py", "", "nodes", 179.6),
            ("a.py", "", "nodes", 200), ("b.py", "", "errors", 5), (None, "", "nodes", 6)]
    _records(spark, rows).write.parquet(os.path.join(work_dir, "replay_topic.parquet"))
    got = {(r.file_path, r.topic.split(".")[-1], r.records, r.lag_seconds, r.complete, (r.run_start - START).total_seconds())
           for r in topic_lag_by_file(spark, work_dir).collect()}
    assert got == {("a.py", "nodes", 1, 0.0, True, 0), ("a.py", "edges", 1, 0.0, True, 0), ("a.py", "metadata", 1, 0.0, True, 0),
                   ("a.py", "nodes", 2, 20.4, False, 179.6), ("b.py", "errors", 1, 0.0, True, 5)}


def test_label_history_of_a_topic(spark, small_dir):
    rows = ingest_node_labels_history(spark, small_dir).collect()
    assert rows and len({r.node_id for r in rows}) == len(rows)
    assert all(a != b for r in rows for a, b in zip(r.node_types, r.node_types[1:]))
    assert all(set(r.stale_labels) == set(r.node_types) - set(r.node_types[-1:]) for r in rows)
