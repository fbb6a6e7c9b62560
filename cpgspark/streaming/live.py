"""Keep a graph that is an exact image of the newest sources.

File versions arrive in any order.  The current version of a file is the latest one
that parses, by commit time and then commit.  Each micro-batch builds the versions
that are newer than the current ones and writes their whole graphs to folders of its
own; a node or edge is in the store when its version is current, so what an edit
removed is gone without a search for it, and what came back is there once.

The same batch publishes what it changed as events, with ``is_delete`` true for each
node and edge that vanished, so that others can follow
(:mod:`cpgspark.operators.deletes` applies them).

The list of new versions is written last.  Readers take the newest batch that has it,
so nodes and edges change together, and a retried batch that has it is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cpgspark.operators.extract import EDGE_COLUMNS, FILE_KEY, CpgBuild
from cpgspark.operators.publish import encode_deletes, encode_events
from cpgspark.schemas import TABLE_SCHEMAS
from cpgspark.session import written
from cpgspark.sources import discovery
from cpgspark.streaming import jobs

NODE_COLUMNS = ["node_id", "node_type", "name", "file_path", "line_start", "line_end", "col_start", "col_end", "repo_commit"]
VERSIONS = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("version", T.StructType([
    T.StructField("committed_at", T.TimestampType()), T.StructField("repo_commit", T.StringType())]))])
TABLES = {"nodes": NODE_COLUMNS, "edges": [*EDGE_COLUMNS, "repo_commit"]}


def _newest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("file_path").agg(F.max("version").alias("version"))


def last_commit(spark: SparkSession, store_dir: str) -> int:
    """The newest batch that is complete, -1 before the first."""
    return max(jobs._numbered_dirs(spark, f"{store_dir}/versions", jobs.BATCH_COL, complete=True), default=-1)


def current_versions(spark: SparkSession, store_dir: str, last: int) -> DataFrame:
    """The current version of each file after batch ``last``."""
    rows = jobs._union(jobs._store_sources(spark, f"{store_dir}/versions", last)[0])
    return spark.createDataFrame([], VERSIONS) if rows is None else _newest(rows)


def _of_current(rows: DataFrame, versions: DataFrame) -> DataFrame:
    return rows.join(versions.select("file_path", "version.repo_commit"), FILE_KEY, "left_semi")


def live_graph(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The tables ``nodes`` and ``edges``, both as of the newest complete batch; empty before the first."""
    last = last_commit(spark, store_dir)
    versions = current_versions(spark, store_dir, last)
    tables = {}
    for name, columns in TABLES.items():
        rows = jobs._union(jobs._store_sources(spark, f"{store_dir}/{name}", last)[0])
        tables[name] = (spark.createDataFrame([], TABLE_SCHEMAS[f"graph_{name}"]) if rows is None
                        else _of_current(rows, versions)).select(*columns)
    return tables


def compact(spark: SparkSession, store_dir: str) -> None:
    """Write the tables again without the rows of versions that are no longer current."""
    last = last_commit(spark, store_dir)
    versions = current_versions(spark, store_dir, last)
    for name in TABLES:
        jobs._compact(spark, f"{store_dir}/{name}", lambda rows: _of_current(rows, versions), last)
    jobs._compact(spark, f"{store_dir}/versions", _newest, last)


def _newer_builds(batch: DataFrame, current: DataFrame) -> tuple[CpgBuild, DataFrame]:
    """A build of the batch's new current versions, with the failures of all its files, and these versions."""
    selected = discovery.is_python_source(F.col("file_path")) & ~discovery.is_excluded(F.col("file_path"))
    version = F.struct("committed_at", "repo_commit").alias("version")
    known = current.withColumnRenamed("version", "known")
    newer = (batch.where(selected).select(*FILE_KEY, "content", version).distinct()
             .join(known, "file_path", "left").where(F.col("known").isNull() | (F.col("version") > F.col("known"))))
    candidates = written(newer.drop("known"))
    build = CpgBuild(discovery.decode_sources(candidates.drop("version")))
    parsed = build.syntax.where(F.col("kind") == "Module").select(*FILE_KEY)
    versions = written(_newest(candidates.join(parsed, FILE_KEY, "left_semi")))
    failed = build.syntax.where(F.col("error_type").isNotNull())
    build.syntax = _of_current(build.syntax, versions).unionByName(failed)
    return build, versions


def batch_writer(store_dir: str, topics_dir: str, run_time: str, compact_every: int = 50):
    """Brings the store up to date with micro-batches of source rows; every ``compact_every``
    of them it is compacted."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = last_commit(spark, store_dir)
        if batch_id <= last:
            return
        build, versions = _newer_builds(batch, current_versions(spark, store_dir, last))
        new = {"nodes": build.nodes, "edges": build.store_edges().edges.dropDuplicates(["edge_id"])}
        events = encode_events(build, run_time)
        if last >= 0:
            replaced = {name: rows.drop("repo_commit").join(versions.select("file_path", "version.repo_commit"), "file_path")
                        for name, rows in live_graph(spark, store_dir).items()}
            events = events.unionByName(encode_deletes(
                replaced["nodes"].join(new["nodes"], ["file_path", "node_id"], "left_anti"),
                replaced["edges"].join(new["edges"], ["file_path", "edge_id"], "left_anti"), run_time))
        jobs.publish_batch(spark, events, topics_dir, batch_id, ("seq",))
        for name, columns in TABLES.items():
            new[name].select(*columns).write.mode("overwrite").parquet(jobs._batch_dir(f"{store_dir}/{name}", batch_id))
        versions.write.mode("overwrite").parquet(jobs._batch_dir(f"{store_dir}/versions", batch_id))
        if (batch_id + 1) % compact_every == 0:
            compact(spark, store_dir)
    return handle
