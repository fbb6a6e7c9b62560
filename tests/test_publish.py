"""Publishing events to topic folders, in batch and as a stream."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from cpgspark.operators.publish import append_topics, encode_events
from tests.helpers import build_from_texts, rows_of

# Made-up source files for the tests.
FILES = {
    "pkg/a.py": "def f(x):\n    y = x * x\n    return g(y)\n\ndef g(v):\n    return v\n",
    "pkg/b.py": "import os\nclass C:\n    def m(self):\n        return os.sep\n",
    "pkg/bad.py": "def broken(:\n",
}
RUN_TIME = "2026-03-05T12:00:00+00:00"


def test_publish_layout_and_values(spark, work_dir):
    build = build_from_texts(spark, FILES, commit="c1")
    out = os.path.join(work_dir, "topics")
    append_topics(encode_events(build, RUN_TIME, repo="org/repo"), out)
    records = rows_of(spark.read.parquet(out))
    by_topic = {}
    for r in records:
        by_topic.setdefault(r["topic"], []).append(r)
    assert len(by_topic["code.events.nodes"]) == build.nodes.count()
    assert len(by_topic["code.events.edges"]) == build.edges.count()
    assert len(by_topic["code.events.metadata"]) == 2
    assert len(by_topic["code.events.errors"]) == 1
    for topic, recs in by_topic.items():
        partitions = {}
        for r in recs:
            partitions.setdefault(r["key"], set()).add(r["partition"])
            event = json.loads(bytes(r["value"]))
            assert event["schema_version"] == "v1" and event["event_timestamp"] == RUN_TIME
            assert event["file_path"] == bytes(r["key"]).decode() and event["repo_commit"] == "c1"
            assert ("repo" in event) == (topic in ("code.events.nodes", "code.events.metadata"))
        assert all(len(p) == 1 for p in partitions.values())
        offsets = {}
        for r in recs:
            offsets.setdefault(r["partition"], []).append(r["offset"])
        assert all(len(set(o)) == len(o) for o in offsets.values())
    nodes = [json.loads(bytes(r["value"])) for r in by_topic["code.events.nodes"]]
    module = [n for n in nodes if n["node_type"] == "Module"][0]
    assert module["col_start"] is None and "name" in module and module["line_start"] == 0


def test_offsets_follow_production_order(spark, work_dir):
    build = build_from_texts(spark, FILES, commit="c1")
    out = os.path.join(work_dir, "topics")
    append_topics(encode_events(build, RUN_TIME), out)
    nodes = spark.read.parquet(out).where(F.col("topic") == "code.events.nodes")
    rows = sorted(rows_of(nodes), key=lambda r: (r["partition"], r["offset"]))
    per_key = {}
    for r in rows:
        event = json.loads(bytes(r["value"]))
        per_key.setdefault(event["file_path"], []).append((event["line_start"], event["node_type"]))
    # The module node is produced first, then nodes in pre-order.
    assert all(seq[0][1] == "Module" for seq in per_key.values())
