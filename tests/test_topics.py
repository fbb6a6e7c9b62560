"""Topics and streams: folder tables, single JSON objects, offsets and commit order."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from cpgspark.functions.jsonfields import parse_object
from cpgspark.operators.metadata_queries import metadata_quality
from cpgspark.plans import events
from cpgspark.schemas import TABLE_SCHEMAS
from cpgspark.sources.discovery import limit_sources
from tests.helpers import rows_of


@pytest.mark.parametrize("text, good", [
    ('{"a": 1}', True), ('\n\t {"a": 1} \n', True), ("{}", True), ('{"a": 1} xyz', False), ('{"a": 1}{"b": 2}', False),
    ('{"a": 1}, {"b": 2}', False), ("[1]", False), ("1", False), ("", False), ('{"a": ', False),
    ('{"a": 1}, "end of value"', False)])
def test_exactly_one_object(spark, text, good):
    df = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    assert df.select(parse_object(F.col("value")).isNotNull()).first()[0] is good


def _sources(spark, folder, rows):
    path = os.path.join(folder, "source_files.parquet")
    schema = TABLE_SCHEMAS["source_files"]
    df = spark.createDataFrame(rows, "repo_commit string, file_path string, content string, committed_at string")
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(path)


def test_publishing_twice_goes_on_behind_the_first(spark, work_dir):
    _sources(spark, work_dir, [("c1", "a.py", "def f():\n    return 1\n", "2026-03-02 00:00:00"),
                               ("c1", "b.py", "x = 1\n", "2026-03-02 00:00:00")])
    out = os.path.join(work_dir, "topics")
    first = events.publish_cpg_events(spark, work_dir, "c1", "t1", out_dir=out).count()
    second = rows_of(events.publish_cpg_events(spark, work_dir, "c1", "t2", out_dir=out))
    assert len(second) == first and {json.loads(r["value"])["event_timestamp"] for r in second} == {"t2"}
    records = rows_of(spark.read.parquet(out).select("topic", "partition", "offset", F.col("value").cast("string")))
    assert len({(r["topic"], r["partition"], r["offset"]) for r in records}) == 2 * first
    last = max(r["offset"] for r in records if '"t1"' in r["value"])
    assert all(r["offset"] > last for r in records if '"t2"' in r["value"])


def test_zero_means_all_sources_in_order(spark):
    df = spark.createDataFrame([("c1", f"{name}.py", None) for name in "bac"], "repo_commit string, file_path string, content binary")
    assert [r.file_path for r in limit_sources(df, "c1", 0).collect()] == ["a.py", "b.py", "c.py"]


def test_quality_issues_quote_text_in_one_way(spark, small_dir):
    state = spark.read.parquet(os.path.join(small_dir, "file_state.parquet")).limit(1).withColumn("language", F.lit("it's"))
    assert "language='it's'" in metadata_quality(state).first().issues
