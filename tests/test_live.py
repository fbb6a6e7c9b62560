"""The graph of the newest sources: any order and split of file versions, retries, and followers of its events."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest

from cpgspark.operators import deletes
from cpgspark.operators.extract import CpgBuild
from cpgspark.schemas import EDGES_TOPIC, NODES_TOPIC, TABLE_SCHEMAS
from cpgspark.sources.discovery import decode_sources
from cpgspark.streaming import live
from tests.helpers import rows_of

# File versions made up for the tests: an edit that removes a function which later comes back, a version
# that does not parse, one that cannot be read, a tie in time, an old version that arrives late.
ONE, TWO = "def one(x):\n    return x\n", "def two(y):\n    z = one(y)\n    return z\n"
DAY = lambda n: datetime(2026, 3, n)
VERSIONS = [
    ("c1", "a.py", ONE + TWO, DAY(1)), ("c2", "a.py", ONE, DAY(2)), ("c3", "a.py", "# back\n" + ONE + TWO, DAY(3)),
    ("c4", "a.py", "def broken(:\n", DAY(4)), ("c5", "a.py", None, None),
    ("c1", "b.py", ONE + TWO, DAY(1)), ("c2", "b.py", TWO, DAY(2)),
    ("c1", "c.py", ONE, DAY(1)), ("c2", "c.py", ONE + "y = 1\n", DAY(1)),
    ("c1", "only_broken.py", "if\n", DAY(1)), ("c1", "tests/test_a.py", ONE, DAY(1)), ("c1", "empty.py", "", DAY(1)),
]
CURRENT = {"a.py": "c3", "b.py": "c2", "c.py": "c2", "empty.py": "c1"}


def source_rows(spark, versions):
    rows = [(c, p, None if text is None else bytearray(text.encode()), at) for c, p, text, at in versions]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["source_files"])


def graph_of(spark, versions, current):
    """Node rows and edge rows of the current versions, from a build of these alone."""
    rows = source_rows(spark, [v for v in versions if current.get(v[1]) == v[0]])
    build = CpgBuild(decode_sources(rows.drop("committed_at").distinct()))
    return (as_set(build.nodes.select(*live.NODE_COLUMNS)), as_set(build.edges.distinct().select(*live.TABLES["edges"]).distinct()))


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def stored(spark, folder):
    tables = live.live_graph(spark, folder)
    return as_set(tables["nodes"]), as_set(tables["edges"])


def test_deleted_node_takes_its_edges(spark):
    record = lambda topic, at, offset, value: (b"a.py", value.encode(), topic, 0, offset, DAY(at), 0)
    schema = TABLE_SCHEMAS["node_topic"]
    edge = '{"edge_id": "%s", "edge_type": "CALL", "source_node_id": "n1", "target_node_id": "%s"}'
    nodes = deletes.node_changes(spark.createDataFrame([
        record(NODES_TOPIC, 1, 0, '{"node_id": "n1", "name": "f"}'), record(NODES_TOPIC, 1, 1, '{"node_id": "n2", "name": "g"}'),
        record(NODES_TOPIC, 2, 2, '{"node_id": "n2", "is_delete": true}'), record(NODES_TOPIC, 3, 3, '{"node_id": "n2"}')], schema))
    edges = deletes.edge_changes(spark.createDataFrame([
        record(EDGES_TOPIC, 1, 0, edge % ("e1", "n2")), record(EDGES_TOPIC, 3, 1, edge % ("e2", "n2")),
        record(EDGES_TOPIC, 1, 2, edge % ("e3", "n3")), record(EDGES_TOPIC, 1, 3, "no object")], schema))
    assert {(r["node_id"], r["name"]) for r in rows_of(deletes.nodes_left(nodes))} == {("n1", "f"), ("n2", None)}
    assert {r["edge_id"] for r in rows_of(deletes.edges_left(edges, nodes))} == {"e2", "e3"}
