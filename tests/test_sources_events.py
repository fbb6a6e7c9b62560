"""Source selection, event decoding, contract checks and dead letters."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cpgspark.operators import events as EV
from cpgspark.schemas import EDGES_TOPIC, ERRORS_TOPIC, METADATA_TOPIC, NODES_TOPIC, TOPIC_RECORD
from cpgspark.sources import discovery
from tests.helpers import rows_of

KEPT = ["a.py", "_p.py", "__main__.py", ".ci/c.py", "testing_utils.py", "a_test_b.py",
        "pkg/modeling_test_x.py"]
DROPPED = ["test_a.py", "a_test.py", "tests/a.py", "x/test/a.py", "setup.py", "conftest.py",
           "__init__.py", ".git/a.py", "a.PY", "b.pyi", "notes.md"]
T0 = dt.datetime(2026, 3, 5, 12, 0, 0)


def _sources(spark, paths, commit="c1"):
    rows = [(commit, p, bytearray(b"x = 1\n"), None) for p in paths]
    rows.append((commit, "a.py", bytearray(b"x = 1\n"), None))  # an exact repeated row
    rows.append(("other", "only_other.py", bytearray(b"y = 2\n"), None))
    return spark.createDataFrame(rows, "repo_commit string, file_path string, content binary, "
                                       "committed_at timestamp")


def test_discovery_rules(spark):
    src = _sources(spark, KEPT + DROPPED)
    kept = sorted(r["file_path"] for r in rows_of(discovery.filter_sources(src, "c1")))
    assert kept == sorted(KEPT)
    scanned = {r["file_path"] for r in rows_of(discovery.scan_sources(src, "c1"))}
    assert scanned == set(KEPT) | {p for p in DROPPED if p.endswith(".py") and not p.startswith(".git")}
    counts = rows_of(discovery.discovery_counts(src, "c1"))[0]
    assert counts == {"total_files": len(scanned), "kept_files": len(KEPT),
                      "excluded_files": len(scanned) - len(KEPT)}
    limited = [r["file_path"] for r in rows_of(discovery.limit_sources(src, "c1", 3))]
    assert limited == sorted(KEPT, key=lambda p: p.encode())[:3]


def _record(topic, key, value, offset, partition=0, ts=T0):
    raw = value if isinstance(value, (bytes, type(None))) else json.dumps(value).encode()
    return (key.encode() if key is not None else None, bytearray(raw) if raw is not None else None,
            topic, partition, offset, ts, 0)


def _meta(path="p.py", **over):
    event = {"schema_version": "v1", "event_timestamp": "2026-03-05T12:00:00+00:00",
             "file_path": path, "file_hash": "a" * 64, "language": "python", "loc": 3,
             "num_nodes": 2, "num_edges": 1, "repo_commit": "c1"}
    event.update(over)
    return {k: v for k, v in event.items() if v is not ...}


def test_valid_metadata_checks(spark):
    # Made-up metadata events, each breaking one of the consumer's checks.
    cases = [
        (_meta(), True),
        (_meta(schema_version="v2"), False),
        (_meta(file_hash="A" * 64), False),
        (_meta(file_hash="a" * 63), False),
        (_meta(loc=-1), False),
        (_meta(loc="3"), False),
        (_meta(num_edges=...), False),
        (_meta(language="Python"), False),
        (_meta(repo_commit=None), False),
        (_meta(event_timestamp="junk"), True),
        (_meta(extra_member=1), True),
    ]
    records = [_record(METADATA_TOPIC, "p.py", ev, i) for i, (ev, _) in enumerate(cases)]
    records.append(_record(METADATA_TOPIC, "P.py", _meta(), 100))  # key differs from path
    records.append(_record(METADATA_TOPIC, "p.py", b'{"schema_version": "v1", "file_pa', 101))
    df = spark.createDataFrame(records, TOPIC_RECORD)
    good = sorted(r["offset"] for r in rows_of(EV.valid_metadata(df)))
    assert good == [i for i, (_, ok) in enumerate(cases) if ok]
    dead = {r["offset"]: r["reason"] for r in rows_of(EV.dead_letters(df))}
    assert dead[101] == "not_json" and dead[100] == "invalid_metadata"
    assert set(dead) == {i for i, (_, ok) in enumerate(cases) if not ok} | {100, 101}


def test_contract_violations(spark):
    node = {"schema_version": "v1", "event_timestamp": "2026-03-05T12:00:00Z", "node_id": "ab" * 12,
            "node_type": "If", "name": None, "file_path": "p.py", "line_start": 1, "line_end": 2,
            "col_start": 0, "col_end": None, "repo_commit": "c1"}
    edge = {"schema_version": "v0", "event_timestamp": "2026-03-05 12:00:00", "edge_id": "AB" * 12,
            "edge_type": "CONTROL", "source_node_id": "ab" * 12, "target_node_id": None,
            "file_path": "p.py", "repo_commit": "c1", "surprise": 1}
    err = {"schema_version": "v1", "event_timestamp": "2026-03-05T12:00:00.123+01:00",
           "file_path": "p.py", "error_type": "SyntaxError", "repo_commit": "c1"}
    meta = _meta(loc=-2, num_nodes="2")
    df = spark.createDataFrame([
        _record(NODES_TOPIC, "p.py", node, 1), _record(EDGES_TOPIC, "p.py", edge, 2),
        _record(ERRORS_TOPIC, "p.py", err, 3), _record(METADATA_TOPIC, "p.py", meta, 4),
        _record(NODES_TOPIC, "p.py", b"[1, 2]", 5)], TOPIC_RECORD)
    out = {}
    for topic in (NODES_TOPIC, EDGES_TOPIC, ERRORS_TOPIC, METADATA_TOPIC):
        for r in rows_of(EV.check_contract(df.where(F.col("topic") == topic), topic)):
            out[r["offset"]] = r["violations"]
    assert 1 not in out
    assert out[2] == sorted(["const:schema_version", "format:event_timestamp", "pattern:edge_id",
                             "enum:edge_type", "type:target_node_id", "extra:surprise"])
    assert out[3] == ["required:error_message"]
    assert out[4] == ["minimum:loc", "type:num_nodes"]
    assert out[5] == ["json"]


def test_decode_and_times(spark):
    values = {"2026-03-05T12:00:00+00:00": dt.datetime(2026, 3, 5, 12),
              "2026-03-05T12:00:00.123Z": dt.datetime(2026, 3, 5, 12, 0, 0, 123000),
              "2026-03-05T13:00:00.123456+01:00": dt.datetime(2026, 3, 5, 12, 0, 0, 123456),
              "2026-03-05 12:00:00+00:00": None, "junk": None, "2026-03-05T12:00:00.12+00:00": None}
    recs = [_record(ERRORS_TOPIC, "p.py", {"event_timestamp": ts, "file_path": "p.py"}, i)
            for i, ts in enumerate(values)]
    recs.append(_record(ERRORS_TOPIC, None, {"event_timestamp": 5}, 99))
    df = spark.createDataFrame(recs, TOPIC_RECORD)
    times = {r["event_timestamp"]: r["event_time"] for r in rows_of(EV.event_times(df))}
    for text, expected in values.items():
        assert times[text] == expected, text
    decoded = {r["offset"]: r for r in rows_of(EV.decode_events(df))}
    assert decoded[99]["key"] is None and decoded[99]["event_timestamp"] is None
    assert decoded[0]["members"] == ["event_timestamp", "file_path"] and decoded[0]["is_object"]


def test_duplicates_and_hot_keys(spark):
    recs = [_record(EDGES_TOPIC, "hot.py", {"n": 1}, i, partition=i % 3) for i in range(6)]
    recs += [_record(EDGES_TOPIC, f"f{i}.py", {"n": i}, 100 + i) for i in range(94)]
    df = spark.createDataFrame(recs, TOPIC_RECORD)
    dups = rows_of(EV.duplicate_events(df))
    assert len(dups) == 1 and dups[0]["copies"] == 6 and dups[0]["first_offset"] == 0
    hot = {r["key"]: r["records"] for r in rows_of(EV.hot_file_keys(df, 0.02))}
    assert hot == {"hot.py": 6}
