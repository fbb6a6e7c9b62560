"""Small builders for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cpgspark.operators.extract import CpgBuild
from cpgspark.sources.discovery import decode_sources


def build_from_texts(spark: SparkSession, files: dict[str, str | bytes | None],
                     commit: str = "dev") -> CpgBuild:
    """A build over in-memory files (text is encoded as UTF-8)."""
    rows = []
    for path, body in files.items():
        content = body.encode("utf-8") if isinstance(body, str) else body
        rows.append((commit, path, bytearray(content) if content is not None else None))
    df = spark.createDataFrame(rows, "repo_commit string, file_path string, content binary")
    return CpgBuild(decode_sources(df))


def rows_of(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
