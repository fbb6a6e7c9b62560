"""Jobs over the raw topics, and jobs that apply topics to the stores."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.operators import events as EV
from cpgspark.operators import replays
from cpgspark.operators import state as ST
from cpgspark.operators.graph_queries import tagged_counts
from cpgspark.operators.incremental import changed_files, patched_stores, reparse_patch, tombstones
from cpgspark.operators.extract import CpgBuild
from cpgspark.operators.publish import append_topics, encode_events, next_offset
from cpgspark.plans.extraction import BASE_COMMIT, LATER_COMMIT, decoded_sources
from cpgspark.schemas import EDGES_TOPIC, ERRORS_TOPIC, METADATA_TOPIC, NODES_TOPIC
from cpgspark.session import new_work_dir
from cpgspark.sources.tables import has_files, read_table, read_topics


def _topic(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()


# ------------------------------------------------------------- topic records
def decode_events(spark, d):
    return EV.decode_events(read_topics(spark, d))


def parse_event_time(spark, d):
    return EV.event_times(read_topics(spark, d))


def valid_metadata(spark, d):
    return EV.valid_metadata(_topic(spark, d, "metadata_topic"))


def size_timeline(spark, d):
    return replays.size_timeline(_topic(spark, d, "metadata_topic"))


TOPIC_TABLES = {"node_topic": NODES_TOPIC, "edge_topic": EDGES_TOPIC,
                "metadata_topic": METADATA_TOPIC, "error_topic": ERRORS_TOPIC}


def check_contract(spark, d):
    """Contract violations of all four topics; each table is checked only
    against its own topic's rules."""
    out = None
    for table, topic in TOPIC_TABLES.items():
        part = EV.check_contract(_topic(spark, d, table), topic)
        out = part if out is None else out.unionByName(part)
    return out


def dead_letters(spark, d):
    return EV.dead_letters(read_topics(spark, d, ("node_topic", "edge_topic", "metadata_topic")))


def late_events(spark, d):
    return EV.late_events(read_topics(spark, d))


def topic_partition_stats(spark, d):
    return EV.topic_partition_stats(read_topics(spark, d))


def duplicate_events(spark, d):
    return EV.duplicate_events(read_topics(spark, d))


def error_summary(spark, d):
    return EV.error_summary(_topic(spark, d, "error_topic"))


def hot_file_keys(spark, d, min_share: float = 0.01):
    return EV.hot_file_keys(_topic(spark, d, "edge_topic"), min_share)


def topic_lag_by_file(spark, d, gap_seconds: int = 60):
    return replays.topic_lag_by_file(_topic(spark, d, "replay_topic"), gap_seconds)


def ingest_node_labels_history(spark, d):
    return replays.node_label_history(_topic(spark, d, "replay_topic"))


# ------------------------------------------------------- applying the topics
def merge_nodes(spark, d):
    return ST.merge_nodes(_topic(spark, d, "node_topic"), read_table(spark, d, "graph_nodes"))


def merge_edges(spark, d):
    return ST.merge_edges(_topic(spark, d, "edge_topic"), read_table(spark, d, "graph_edges"))


def placeholder_nodes(spark, d):
    nodes = ST.merge_nodes(_topic(spark, d, "node_topic"), read_table(spark, d, "graph_nodes"))
    edges = ST.merge_edges(_topic(spark, d, "edge_topic"), read_table(spark, d, "graph_edges"))
    return ST.placeholder_nodes(nodes, edges)


def upsert_metadata_topic(spark, d) -> DataFrame:
    """The metadata store after applying the whole topic as one batch."""
    state = read_table(spark, d, "file_state")
    return ST.upsert_metadata(state, ST.latest_valid_metadata(_topic(spark, d, "metadata_topic")))


def replay_delta(spark, d):
    nodes, edges = read_table(spark, d, "graph_nodes"), read_table(spark, d, "graph_edges")
    state = read_table(spark, d, "file_state")
    after_edges = ST.merge_edges(_topic(spark, d, "edge_topic"), edges)
    after_nodes = ST.placeholder_nodes(ST.merge_nodes(_topic(spark, d, "node_topic"), nodes), after_edges)
    after_state = upsert_metadata_topic(spark, d)
    counts = tagged_counts(nodes_before=nodes, nodes_after=after_nodes, edges_before=edges,
                           edges_after=after_edges, files_before=state, files_after=after_state)
    c = F.col
    return counts.select(
        "nodes_before", "nodes_after", (c("nodes_after") - c("nodes_before")).alias("nodes_delta"),
        "edges_before", "edges_after", (c("edges_after") - c("edges_before")).alias("edges_delta"),
        "files_before", "files_after", (c("files_after") - c("files_before")).alias("files_delta"))


DRIFT_FIELDS = ("file_hash", "loc", "num_edges", "num_nodes", "repo_commit")


def metadata_drift(spark, d):
    """Which stored fields the newest valid event per file would change."""
    newest = ST.latest_valid_metadata(_topic(spark, d, "metadata_topic")).select(
        "file_path", *[F.col(f).alias(f"e_{f}") for f in DRIFT_FIELDS])
    stored = read_table(spark, d, "file_state").select(
        "file_path", F.lit(True).alias("_stored"), *[F.col(f).alias(f"s_{f}") for f in DRIFT_FIELDS])
    joined = newest.join(stored, "file_path", "left")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"e_{f}").eqNullSafe(F.col(f"s_{f}")), F.lit(f)) for f in DRIFT_FIELDS]))
    return joined.select("file_path", F.col("_stored").isNotNull().alias("stored"),
                         F.when(F.col("_stored").isNull(), F.array(*[F.lit(f) for f in DRIFT_FIELDS]))
                          .otherwise(changed).alias("changed"))


# ---------------------------------------------------------------- publishing
def publish_cpg_events(spark: SparkSession, d: str, commit: str = BASE_COMMIT,
                       run_time: str | None = None, repo: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Encode one build's events, append them to topic folders, and return
    what was appended as (topic, key, value) text."""
    run_time = run_time or now_iso()
    out_dir = out_dir or new_work_dir(spark, "topics")
    build = CpgBuild(decoded_sources(spark, d, commit)).store_edges()
    first = next_offset(spark.read.parquet(out_dir)) if has_files(spark, out_dir) else 0
    append_topics(encode_events(build, run_time, repo), out_dir, first)
    return spark.read.parquet(out_dir).where(F.col("offset") >= first).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def incremental_reparse(spark: SparkSession, d: str, commit: str = LATER_COMMIT,
                        run_time: str | None = None, repo: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Re-parse only added or modified files of ``commit`` and report per file:
    its status, the nodes and edge events of its new graph, and the stored nodes
    and edges deleted because they vanished.

    Only the re-parsed files' rows and the tombstones are written, as tables under
    ``out_dir``; ``stores_after`` reads the stores with them applied.
    """
    run_time = run_time or now_iso()
    out_dir = out_dir or new_work_dir(spark, "reparse")
    decoded = decoded_sources(spark, d, commit)
    status = changed_files(decoded, read_table(spark, d, "file_state")).select("file_path", "status")
    todo = decoded.join(status.where(F.col("status").isin("added", "modified")), "file_path", "left_semi")
    build = CpgBuild(todo).store_edges()
    dead = tombstones(build, read_table(spark, d, "graph_nodes"), read_table(spark, d, "graph_edges"))
    for name, rows in (reparse_patch(build, run_time, repo) | {"tombstones": dead}).items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    counts = spark.read.parquet(f"{out_dir}/file_state").select("file_path", "num_nodes", "num_edges")
    gone = (spark.read.parquet(f"{out_dir}/tombstones").groupBy("file_path").agg(
        F.count_if(F.col("kind") == "node").alias("deleted_nodes"),
        F.count_if(F.col("kind") == "edge").alias("deleted_edges")))
    return (status.join(counts, "file_path", "left").join(gone, "file_path", "left")
            .select("file_path", "status", "num_nodes", "num_edges",
                    F.coalesce("deleted_nodes", F.lit(0)).alias("deleted_nodes"),
                    F.coalesce("deleted_edges", F.lit(0)).alias("deleted_edges")))


def stores_after(spark: SparkSession, d: str, patch_dir: str) -> dict[str, DataFrame]:
    """The graph and metadata stores with what ``incremental_reparse`` wrote to
    ``patch_dir`` applied, by table name."""
    names = ("graph_nodes", "graph_edges", "file_state")
    patch = {name: spark.read.parquet(f"{patch_dir}/{name}") for name in names}
    return patched_stores(*(read_table(spark, d, name) for name in names), patch,
                          spark.read.parquet(f"{patch_dir}/tombstones"))


# Expected-result SQL (DuckDB) for metadata_drift; tests compare the job with it.
METADATA_DRIFT_SQL = ST.NEWEST_METADATA_SQL + """
SELECT n.file_path, s.file_path IS NOT NULL AS stored,
  CASE WHEN s.file_path IS NULL THEN ['file_hash', 'loc', 'num_edges', 'num_nodes', 'repo_commit']
  ELSE list_filter([
    CASE WHEN n.file_hash IS DISTINCT FROM s.file_hash THEN 'file_hash' END,
    CASE WHEN n.loc IS DISTINCT FROM s.loc THEN 'loc' END,
    CASE WHEN n.num_edges IS DISTINCT FROM s.num_edges THEN 'num_edges' END,
    CASE WHEN n.num_nodes IS DISTINCT FROM s.num_nodes THEN 'num_nodes' END,
    CASE WHEN n.repo_commit IS DISTINCT FROM s.repo_commit THEN 'repo_commit' END], lambda x: x IS NOT NULL)
  END AS changed
FROM newest n LEFT JOIN file_state s ON s.file_path = n.file_path
"""

# Expected-result SQL (DuckDB) for replay_delta, from the store SQL of each part.
REPLAY_DELTA_SQL = f"""
WITH c AS (
  SELECT (SELECT count(*) FROM graph_nodes) AS nodes_before,
         (SELECT count(*) FROM ({ST.PLACEHOLDER_NODES_SQL})) AS nodes_after,
         (SELECT count(*) FROM graph_edges) AS edges_before,
         (SELECT count(*) FROM ({ST.MERGE_EDGES_SQL})) AS edges_after,
         (SELECT count(*) FROM file_state) AS files_before,
         (SELECT count(*) FROM ({ST.NEWEST_METADATA_SQL}
            SELECT file_path FROM newest
            UNION ALL
            SELECT file_path FROM file_state s
            WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.file_path = s.file_path))) AS files_after)
SELECT nodes_before, nodes_after, nodes_after - nodes_before AS nodes_delta,
       edges_before, edges_after, edges_after - edges_before AS edges_delta,
       files_before, files_after, files_after - files_before AS files_delta
FROM c
"""
