"""Read a source tree from a shared file system into a ``source_files`` table.

Spark's ``binaryFile`` source skips hidden and underscore-prefixed paths and
empty files, which are exactly the files discovery must see, so the tree is
listed and read by two small executor steps instead:

1. folders are listed level by level, those of one level by all tasks together, so
   that a tree below a single folder is listed in parallel too;
2. paths are spread over tasks with a hash repartition and each task reads
   its files' bytes, in bounded Arrow batches.

Nothing but the first-level names passes through the driver.  ``.git``
directories are not descended into.  Executors must see ``root`` at the same
path (a shared mount); otherwise load a table of sources instead.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cpgspark.session import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LIST_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("is_folder", T.BooleanType())])
_READ_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                             T.StructField("content", T.BinaryType())])
_BATCH = 256


def _lister(root: str):
    """Lists the entries of each folder in a batch; links to folders are not followed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column("file_path").to_pylist():
                try:
                    with os.scandir(os.path.join(root, folder)) as entries:
                        found = [(f"{folder}/{e.name}", e.is_dir()) for e in entries
                                 if not (e.is_dir() and (e.name == ".git" or e.is_symlink()))]
                except OSError:  # a folder that cannot be listed has no files to offer
                    continue
                for i in range(0, len(found), 4096):
                    paths, folders = zip(*found[i:i + 4096])
                    yield pa.RecordBatch.from_pydict({"file_path": list(paths), "is_folder": list(folders)})
    return run


def _file_paths(spark: SparkSession, root: str) -> DataFrame:
    """All files below ``root``, listed level by level, each level's folders spread over all tasks."""
    first = [(name, os.path.isdir(os.path.join(root, name))) for name in sorted(os.listdir(root)) if name != ".git"]
    level = spark.createDataFrame(first, _LIST_SCHEMA)
    files = level.where(~F.col("is_folder"))
    while not (folders := level.where("is_folder")).isEmpty():
        level = written(folders.select("file_path").repartition("file_path").mapInArrow(_lister(root), _LIST_SCHEMA))
        files = files.unionByName(level.where(~F.col("is_folder")))
    return files.select("file_path")


def _reader(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("file_path").to_pylist()
            for i in range(0, len(paths), _BATCH):
                chunk = paths[i:i + _BATCH]
                contents = []
                for p in chunk:
                    try:
                        with open(os.path.join(root, p), "rb") as fh:
                            contents.append(fh.read())
                    except OSError:  # unreadable: null content, reported later
                        contents.append(None)
                yield pa.RecordBatch.from_pydict(
                    {"file_path": chunk, "content": contents},
                    schema=pa.schema([("file_path", pa.string()), ("content", pa.binary())]))
    return run


def read_source_tree(spark: SparkSession, root: str, commit: str = "dev",
                     suffix: str | None = ".py") -> DataFrame:
    """Rows ``(repo_commit, file_path, content, committed_at)`` for every file
    under ``root`` (relative ``/`` paths), optionally only those ending in
    ``suffix``.  Hidden directories other than ``.git`` are included."""
    root = os.path.abspath(root)
    paths = _file_paths(spark, root)
    if suffix:
        paths = paths.where(F.col("file_path").endswith(suffix))
    files = paths.repartition("file_path").mapInArrow(_reader(root), _READ_SCHEMA)
    return files.select(F.lit(commit).alias("repo_commit"), "file_path", "content",
                        F.lit(None).cast("timestamp").alias("committed_at"))
