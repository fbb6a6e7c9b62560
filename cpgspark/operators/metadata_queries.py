"""Queries over the per-file metadata store (``file_state``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.schemas import FILE_STATE

STATE_COLUMNS = [f.name for f in FILE_STATE.fields]
HASH_PATTERN = r"^[0-9a-f]{64}\z"


def _total(file_state: DataFrame) -> Column:
    return file_state.select(F.count("*")).scalar()


def metadata_overview(file_state: DataFrame, sample: int = 3) -> DataFrame:
    """Row count with the rows of the smallest paths."""
    return (file_state.orderBy("file_path").limit(sample)
            .select(_total(file_state).alias("total_files"), *STATE_COLUMNS))


def metadata_lookup(spark: SparkSession, file_state: DataFrame, path: str) -> DataFrame:
    """Exactly one row for ``path``: its stored row, or nulls beside the path."""
    wanted = spark.createDataFrame([(path,)], "file_path string")
    return (wanted.join(file_state, "file_path", "left")
            .select(_total(file_state).alias("total_files"), *STATE_COLUMNS))


def duplicate_files(file_state: DataFrame) -> DataFrame:
    return (file_state.groupBy("file_path").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def _shown(value: Column, numeric: bool) -> Column:
    """The value in the issue text: text in single quotes, digits for numbers,
    None for null."""
    if numeric:
        return F.coalesce(value.cast("string"), F.lit("None"))
    return F.coalesce(F.concat(F.lit("'"), value, F.lit("'")), F.lit("None"))


def metadata_quality(file_state: DataFrame) -> DataFrame:
    """Which of the eight quality rules each stored row breaks, in rule order."""
    c = F.col
    issues = [
        F.when(~F.coalesce(c("schema_version") == "v1", F.lit(False)),
               F.concat(F.lit("schema_version="), _shown(c("schema_version"), False))),
        F.when(~F.coalesce(c("file_hash").rlike(HASH_PATTERN), F.lit(False)),
               F.lit("file_hash invalid")),
        F.when(~F.coalesce(c("language") == "python", F.lit(False)),
               F.concat(F.lit("language="), _shown(c("language"), False))),
    ]
    for name in ("loc", "num_nodes", "num_edges"):
        issues.append(F.when(c(name).isNull() | (c(name) < 0),
                             F.concat(F.lit(f"{name}="), _shown(c(name), True))))
    issues.append(F.when(c("file_path").isNull() | (c("file_path") == ""), F.lit("file_path missing")))
    issues.append(F.when(c("repo_commit").isNull() | (c("repo_commit") == ""),
                         F.lit("repo_commit missing")))
    return (file_state.select("file_path", F.array_compact(F.array(*issues)).alias("issues"))
            .where(F.size("issues") > 0))


def metadata_stats(file_state: DataFrame) -> DataFrame:
    return file_state.agg(
        F.count("*").alias("total_files"),
        F.sum("loc").cast("bigint").alias("total_loc"),
        F.sum("num_nodes").cast("bigint").alias("total_nodes"),
        F.sum("num_edges").cast("bigint").alias("total_edges"),
        F.avg("loc").alias("avg_loc"), F.max("loc").alias("max_loc"), F.min("loc").alias("min_loc"))


def top_files(file_state: DataFrame, k: int = 10, width: int = 60) -> DataFrame:
    """Files with most nodes; long paths shown as '...' plus their tail."""
    path = F.col("file_path")
    shown = F.when(F.char_length(path) > width, F.concat(F.lit("..."), F.right(path, F.lit(width - 3)))) \
        .otherwise(path)
    return (file_state.orderBy(F.desc_nulls_last("num_nodes"), "file_path").limit(k)
            .select("file_path", shown.alias("display_path"), "loc", "num_nodes", "num_edges"))


def loc_percentiles(file_state: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line counts, within 1/accuracy rank."""
    q = F.percentile_approx("loc", [0.5, 0.9, 0.99], accuracy)
    return (file_state.where(F.col("loc").isNotNull()).agg(q.alias("q"))
            .select(F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# Expected-result SQL (DuckDB, tables as views under their own names) stating what
# the queries above return with default parameters; tests compare them.
METADATA_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM file_state) AS total_files, * FROM file_state
ORDER BY file_path LIMIT 3
"""
DUPLICATE_FILES_SQL = """
SELECT file_path, count(*) AS copies FROM file_state GROUP BY file_path HAVING count(*) > 1
"""
METADATA_STATS_SQL = """
SELECT count(*) AS total_files, sum(loc) AS total_loc, sum(num_nodes) AS total_nodes,
       sum(num_edges) AS total_edges, avg(loc) AS avg_loc, max(loc) AS max_loc, min(loc) AS min_loc
FROM file_state
"""
TOP_FILES_SQL = """
SELECT file_path,
       CASE WHEN length(file_path) > 60 THEN '...' || right(file_path, 57) ELSE file_path END AS display_path,
       loc, num_nodes, num_edges
FROM file_state ORDER BY num_nodes DESC NULLS LAST, file_path LIMIT 10
"""
METADATA_QUALITY_SQL = """
WITH q AS (
  SELECT file_path, list_filter([
    CASE WHEN schema_version IS DISTINCT FROM 'v1'
         THEN 'schema_version=' || coalesce('''' || schema_version || '''', 'None') END,
    CASE WHEN file_hash IS NULL OR NOT regexp_full_match(file_hash, '[0-9a-f]{64}')
         THEN 'file_hash invalid' END,
    CASE WHEN language IS DISTINCT FROM 'python'
         THEN 'language=' || coalesce('''' || language || '''', 'None') END,
    CASE WHEN loc IS NULL OR loc < 0 THEN 'loc=' || coalesce(CAST(loc AS VARCHAR), 'None') END,
    CASE WHEN num_nodes IS NULL OR num_nodes < 0
         THEN 'num_nodes=' || coalesce(CAST(num_nodes AS VARCHAR), 'None') END,
    CASE WHEN num_edges IS NULL OR num_edges < 0
         THEN 'num_edges=' || coalesce(CAST(num_edges AS VARCHAR), 'None') END,
    CASE WHEN file_path IS NULL OR file_path = '' THEN 'file_path missing' END,
    CASE WHEN repo_commit IS NULL OR repo_commit = '' THEN 'repo_commit missing' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM file_state)
SELECT file_path, issues FROM q WHERE len(issues) > 0
"""
