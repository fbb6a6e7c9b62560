"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cpgspark.session import apply_recommended_conf, new_work_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one ``<name>.parquet`` each."""
    apply_recommended_conf(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and
    read back: later steps neither recompute it nor depend on an executor."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_where(docs: DataFrame, keep: Callable[[bytes | None], bool], text_col: str = "text") -> DataFrame:
    """The rows whose text passes ``keep``, with all their columns and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.string()).cast(pa.binary())
            yield batch.filter(pa.array([keep(text.as_py()) for text in texts], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
