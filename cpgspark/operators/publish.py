"""Encode a build as versioned JSON events and append them to topic folders.

Events are keyed by ``file_path``.  A key always maps to the same topic
partition (a stable hash of the key), and within a partition offsets follow
(key, production order).  Offsets are assigned without a single-task pass:
rows are range-partitioned on (topic, partition, key, order), sorted inside
each task, and numbered by ``monotonically_increasing_id``, whose high bits
are the task's range index; so offsets increase along each topic partition
however many tasks write it, with gaps, as Kafka offsets may have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpgspark.operators.extract import CpgBuild
from cpgspark.schemas import (EDGES_TOPIC, ERRORS_TOPIC, METADATA_TOPIC, NODES_TOPIC,
                              TOPIC_PARTITIONS)
from cpgspark.session import checkpoint_root

SCHEMA_VERSION = "v1"
JSON_OPTIONS = {"ignoreNullFields": "false"}


def _envelope(run_time: str) -> list[Column]:
    return [F.lit(SCHEMA_VERSION).alias("schema_version"),
            F.lit(run_time).alias("event_timestamp")]


def _json(topic: str, df: DataFrame, members: list[Column]) -> DataFrame:
    return df.select(F.lit(topic).alias("topic"), F.col("file_path").alias("key"), "repo_commit",
                     F.to_json(F.struct(*members), JSON_OPTIONS).alias("value"), "seq")


def encode_events(build: CpgBuild, run_time: str, repo: str | None = None) -> DataFrame:
    """Node, edge, metadata and error events of a build, as (topic, key,
    repo_commit, value, seq); ``seq`` is the production order within a file and topic."""
    repo_col = [F.lit(repo).alias("repo")] if repo else []
    c = F.col
    nodes = _json(NODES_TOPIC, build.nodes, [
        *_envelope(run_time), c("node_id"), c("node_type"), c("name"), c("file_path"),
        c("line_start"), c("line_end"), c("col_start"), c("col_end"), c("repo_commit"), *repo_col])
    rank = (F.when(c("edge_type") == "AST", 0).when(c("edge_type") == "CFG", 1)
            .when(c("edge_type") == "DFG", 2).otherwise(3))
    edges = _json(EDGES_TOPIC, build.edges.withColumn("seq", rank * F.lit(1 << 40) + c("seq")), [
        *_envelope(run_time), c("edge_id"), c("edge_type"), c("source_node_id"),
        c("target_node_id"), c("dfg_variable"), c("file_path"), c("repo_commit")])
    meta = _json(METADATA_TOPIC, build.file_metadata.withColumn("seq", F.lit(0).cast("long")), [
        *_envelope(run_time), c("file_path"), c("file_hash"), c("language"), c("loc"),
        c("num_nodes"), c("num_edges"), c("repo_commit"), *repo_col])
    errors = _json(ERRORS_TOPIC, build.parse_errors.withColumn("seq", F.lit(0).cast("long")), [
        *_envelope(run_time), c("file_path"), c("error_type"), c("error_message"),
        c("stack_trace"), c("repo_commit")])
    return nodes.unionByName(edges).unionByName(meta).unionByName(errors)


def encode_deletes(nodes: DataFrame, edges: DataFrame, run_time: str) -> DataFrame:
    """Events that delete nodes and edges, laid out as those of ``encode_events``; they
    come before the other events of their file."""
    gone = [*_envelope(run_time), F.col("file_path"), F.col("repo_commit"), F.lit(True).alias("is_delete")]
    first = F.lit(-1).cast("long")
    return (_json(NODES_TOPIC, nodes.withColumn("seq", first), [*gone, F.col("node_id")])
            .unionByName(_json(EDGES_TOPIC, edges.withColumn("seq", first), [
                *gone, *[F.col(c) for c in ("edge_id", "edge_type", "source_node_id", "target_node_id")]])))


def topic_partition(topic: Column, key: Column) -> Column:
    """Stable partition of a key within its topic."""
    count = F.lit(1)
    for name, n in TOPIC_PARTITIONS.items():
        count = F.when(topic == name, F.lit(n)).otherwise(count)
    return F.pmod(F.xxhash64(key), count).cast("int")


def next_offset(records: DataFrame) -> int:
    """An offset behind all that ``records`` hold."""
    return records.agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]


def to_topic_records(events: DataFrame, first_offset: int = 0,
                     order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Events in topic-record layout with partitions and offsets that increase
    along ``order`` within a key, from ``first_offset`` on.  The events are written
    first: a range partitioning reads its input twice."""
    checkpoint_root(events.sparkSession)
    keyed = events.withColumn("partition", topic_partition(F.col("topic"), F.col("key"))).checkpoint()
    by = ("topic", "partition", "key", *order)
    ordered = keyed.repartitionByRange(*by).sortWithinPartitions(*by)
    return ordered.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        "topic", "partition",
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def append_topics(events: DataFrame, out_dir: str, first_offset: int = 0) -> None:
    """Append events to ``out_dir``, one folder per topic."""
    (to_topic_records(events, first_offset).write.mode("append")
     .partitionBy("topic").parquet(out_dir))
