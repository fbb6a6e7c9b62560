"""Select the Python files of one commit, as the project's discovery rules do.

* scan: paths ending in ``.py`` outside any ``.git`` directory;
* filter: drop tests, ``setup.py``, ``conftest.py`` and ``__init__.py``;
* limit: the first N paths in binary order;
* decode: strict UTF-8 with normalised line endings.

Repeated rows (same commit and path) are identical; they collapse in a
map-side partial aggregate before any shuffle, so a path repeated many times
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpgspark.functions.text import normalize_newlines, strict_utf8_text

NOT_READABLE = "FileNotFoundError"
NOT_UTF8 = "UnicodeDecodeError"
# File names the discovery rules exclude outright.
EXCLUDED_NAMES = ("setup.py", "conftest.py", "__init__.py")
# Directory names that mark a test tree.
TEST_DIRS = ("test", "tests")


def is_python_source(path: Column) -> Column:
    """Ends in ``.py`` (case-sensitive) and has no ``.git`` segment."""
    return path.endswith(".py") & ~F.array_contains(F.split(path, "/"), ".git")


def is_excluded(path: Column) -> Column:
    """A test, setup, conftest or package-init file, by name or directory."""
    segments = F.split(path, "/")
    name = F.element_at(segments, -1)
    parents = F.slice(segments, 1, F.size(segments) - 1)
    return (name.startswith("test_") | name.endswith("_test.py")
            | name.isin(*EXCLUDED_NAMES)
            | F.arrays_overlap(parents, F.array(*[F.lit(d) for d in TEST_DIRS])))


def scan_sources(sources: DataFrame, commit: str) -> DataFrame:
    """Distinct Python source paths at ``commit``."""
    return (sources.where((F.col("repo_commit") == commit) & is_python_source(F.col("file_path")))
            .select("file_path").distinct())


def _one_row_per_path(rows: DataFrame) -> DataFrame:
    # Rows with the same commit and path are identical, so a hash distinct on
    # (path, bytes) keeps one per path without an aggregation buffer.
    return rows.distinct()


def filter_sources(sources: DataFrame, commit: str) -> DataFrame:
    """Kept files at ``commit``: one row per path with its bytes."""
    rows = sources.where((F.col("repo_commit") == commit)
                         & is_python_source(F.col("file_path"))
                         & ~is_excluded(F.col("file_path")))
    return _one_row_per_path(rows.select("file_path", "content"))


def limit_sources(sources: DataFrame, commit: str, n: int) -> DataFrame:
    """Kept files at ``commit`` with the ``n`` smallest paths in binary order; 0 means all.
    Paths are chosen first, so only the chosen files' bytes are shuffled."""
    if n > 0:
        chosen = scan_sources(sources, commit).where(~is_excluded(F.col("file_path"))).orderBy("file_path").limit(n)
        sources = sources.join(chosen, "file_path", "left_semi")
    return filter_sources(sources, commit).orderBy("file_path")


def decode_sources(selected: DataFrame) -> DataFrame:
    """Decoded text per file, or the reason it cannot be read.  Columns other
    than ``content`` (such as ``repo_commit``) are carried along."""
    text = strict_utf8_text(F.col("content"))
    carried = [c for c in selected.columns if c != "content"]
    return selected.select(
        *carried,
        normalize_newlines(text).alias("text"),
        F.when(F.col("content").isNull(), F.lit(NOT_READABLE))
         .when(text.isNull(), F.lit(NOT_UTF8)).alias("error_type"),
    )


def discovery_counts(sources: DataFrame, commit: str) -> DataFrame:
    """Files found, kept and excluded at ``commit``, in one pass."""
    found = (sources.where((F.col("repo_commit") == commit) & is_python_source(F.col("file_path")))
             .select("file_path").distinct())
    return found.agg(
        F.count("*").alias("total_files"),
        F.count_if(~is_excluded(F.col("file_path"))).alias("kept_files"),
    ).select("total_files", "kept_files",
             (F.col("total_files") - F.col("kept_files")).alias("excluded_files"))


def files_by_top_dir(sources: DataFrame, commit: str) -> DataFrame:
    """Discovered files per first path segment, largest first."""
    return (scan_sources(sources, commit)
            .groupBy(F.substring_index("file_path", "/", 1).alias("top_dir"))
            .agg(F.count("*").alias("files"))
            .orderBy(F.desc("files"), F.asc("top_dir")))


# Expected-result SQL (DuckDB, tables as views under their own names) for the
# default commit; tests compare the jobs above with it.
SCAN_SOURCES_SQL = """
SELECT DISTINCT file_path FROM source_files
WHERE repo_commit = 'a41c9e2' AND suffix(file_path, '.py')
  AND NOT list_contains(string_split(file_path, '/'), '.git')
"""
FILES_BY_TOP_DIR_SQL = """
SELECT split_part(file_path, '/', 1) AS top_dir, count(DISTINCT file_path) AS files
FROM source_files
WHERE repo_commit = 'a41c9e2' AND suffix(file_path, '.py')
  AND NOT list_contains(string_split(file_path, '/'), '.git')
GROUP BY 1 ORDER BY files DESC, top_dir
"""
FILTER_SOURCES_SQL = """
WITH s AS (
  SELECT DISTINCT file_path, content, string_split(file_path, '/') AS seg FROM source_files
  WHERE repo_commit = 'a41c9e2' AND suffix(file_path, '.py') AND NOT list_contains(seg, '.git'))
SELECT file_path, content FROM s
WHERE NOT (starts_with(seg[-1], 'test_') OR suffix(seg[-1], '_test.py')
           OR seg[-1] IN ('setup.py', 'conftest.py', '__init__.py')
           OR list_has_any(seg[1:len(seg) - 1], ['test', 'tests']))
"""
DISCOVERY_COUNTS_SQL = """
WITH found AS (
  SELECT DISTINCT file_path, string_split(file_path, '/') AS seg FROM source_files
  WHERE repo_commit = 'a41c9e2' AND suffix(file_path, '.py') AND NOT list_contains(seg, '.git')),
kept AS (
  SELECT * FROM found
  WHERE NOT (starts_with(seg[-1], 'test_') OR suffix(seg[-1], '_test.py')
             OR seg[-1] IN ('setup.py', 'conftest.py', '__init__.py')
             OR list_has_any(seg[1:len(seg) - 1], ['test', 'tests'])))
SELECT (SELECT count(*) FROM found) AS total_files, (SELECT count(*) FROM kept) AS kept_files,
       (SELECT count(*) FROM found) - (SELECT count(*) FROM kept) AS excluded_files
"""
DECODE_SOURCES_SQL = f"""
WITH sel AS ({FILTER_SOURCES_SQL}),
dec AS (SELECT file_path, content, TRY(decode(content)) AS raw FROM sel)
SELECT file_path, regexp_replace(raw, '\\r\\n?', chr(10), 'g') AS text,
       CASE WHEN content IS NULL THEN 'FileNotFoundError'
            WHEN raw IS NULL THEN 'UnicodeDecodeError' END AS error_type
FROM dec
"""
LIMIT_SOURCES_SQL = f"""
SELECT file_path, content FROM ({FILTER_SOURCES_SQL}) ORDER BY file_path LIMIT 30
"""
