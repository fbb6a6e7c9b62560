"""Explicit schemas of the tables the jobs read and write; never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()

SOURCE_FILES = T.StructType([
    T.StructField("repo_commit", S),
    T.StructField("file_path", S),
    T.StructField("content", T.BinaryType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Topic records in the column layout a Kafka reader returns.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", I),
    T.StructField("offset", L),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", I),
])

GRAPH_NODES = T.StructType([
    T.StructField("node_id", S),
    T.StructField("labels", T.ArrayType(S)),
    T.StructField("node_type", S),
    T.StructField("name", S),
    T.StructField("file_path", S),
    T.StructField("line_start", I),
    T.StructField("line_end", I),
    T.StructField("col_start", I),
    T.StructField("col_end", I),
    T.StructField("repo", S),
    T.StructField("repo_commit", S),
    T.StructField("schema_version", S),
    T.StructField("event_timestamp", S),
])

GRAPH_EDGES = T.StructType([
    T.StructField("edge_id", S),
    T.StructField("edge_type", S),
    T.StructField("source_node_id", S),
    T.StructField("target_node_id", S),
    T.StructField("dfg_variable", S),
    T.StructField("file_path", S),
    T.StructField("repo_commit", S),
    T.StructField("schema_version", S),
    T.StructField("event_timestamp", S),
])

FILE_STATE = T.StructType([
    T.StructField("file_path", S),
    T.StructField("file_hash", S),
    T.StructField("language", S),
    T.StructField("loc", I),
    T.StructField("num_nodes", I),
    T.StructField("num_edges", I),
    T.StructField("repo", S),
    T.StructField("repo_commit", S),
    T.StructField("schema_version", S),
    T.StructField("event_timestamp", S),
])

# Topic names of the four event kinds, and their partition counts.
NODES_TOPIC = "code.events.nodes"
EDGES_TOPIC = "code.events.edges"
METADATA_TOPIC = "code.events.metadata"
ERRORS_TOPIC = "code.events.errors"
TOPIC_PARTITIONS = {NODES_TOPIC: 3, EDGES_TOPIC: 3, METADATA_TOPIC: 1, ERRORS_TOPIC: 1}

TABLE_SCHEMAS = {
    "source_files": SOURCE_FILES,
    "node_topic": TOPIC_RECORD,
    "edge_topic": TOPIC_RECORD,
    "metadata_topic": TOPIC_RECORD,
    "error_topic": TOPIC_RECORD,
    "replay_topic": TOPIC_RECORD,
    "graph_nodes": GRAPH_NODES,
    "graph_edges": GRAPH_EDGES,
    "file_state": FILE_STATE,
}
