"""Load the project's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  Reads use the declared
schemas, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cpgspark.schemas import TABLE_SCHEMAS
from cpgspark.session import apply_recommended_conf, broadcast_by_measured_size


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table by name; known tables are read with their declared schema.

    Jobs read their tables through here, so the runtime settings they rely on
    (UTC session time, co-partitioned joins, JSON parsing, broadcasts by measured size)
    are applied first.
    """
    apply_recommended_conf(spark)
    broadcast_by_measured_size(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_topics(spark: SparkSession, tables_dir: str,
                names: tuple[str, ...] = ("node_topic", "edge_topic", "metadata_topic", "error_topic")
                ) -> DataFrame:
    """The union of several topic tables; each record keeps its ``topic``."""
    frames = [read_table(spark, tables_dir, n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a streaming source, read with its declared schema.

    A table stored as a folder of files is streamed file by file.  A table that
    is one file is streamed from the folder around it, filtered to its name.
    """
    apply_recommended_conf(spark)
    broadcast_by_measured_size(spark)
    path = table_path(tables_dir, name)
    if _is_folder(spark, path):
        return stream_folder(spark, path, name, max_files_per_trigger)
    reader = (spark.readStream.schema(TABLE_SCHEMAS[name])
              .option("pathGlobFilter", f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(tables_dir.rstrip("/"))


def has_files(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists and holds anything."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(where) and len(store.listStatus(where)) > 0


def _is_folder(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files of a known table as a streaming source."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
