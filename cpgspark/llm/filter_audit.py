"""Show how document filters interact: what each removes in every order of applying them.

A document is removed by the first filter of an order that it fails.  With the
filters failed as a mask (0 where failed, else infinite) and the filters' places
in each order, the removing step is the minimum over filters of mask plus place:
a min-plus product of the mask matrix and the matrix of places.  It depends on the
mask only, so documents are counted by mask first, and the counts are then
scattered over orders and steps with weights for good and toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.llm.storage import read

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
CAPITALS, MARKUP = bytes(range(65, 91)), b"#$%&*|"
INSIDE = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not start a character


def failed_filters(text: bytes) -> int:
    """Bits of the filters that a text fails by itself.

    A: under 100 words; B: under 80 % distinct words; C: capitals A-Z are over a tenth
    of the characters; D: markup or table characters.
    """
    found = text.split()  # at the six ASCII white space characters
    n, size = len(found), len(text.translate(None, INSIDE))
    fails = (n < 100, 100 * len(set(found)) < 80 * n,
             100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * size, len(text.translate(None, MARKUP)) < len(text))
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array([failed_filters(text) for text in texts], pa.int32()),
            pa.array([sha256(text).digest() for text in texts], pa.binary())], ["doc_id", "part", "mask", "content"])


def removing_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """(orders, steps): all orders of the filters, and for each mask and order the
    step that removes, 1 for the first; one more than there are filters: none does."""
    orders = np.array(list(permutations(range(filters))))
    places = np.argsort(orders, axis=1) + 1  # of each filter in each order
    failed = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    mask = np.where(failed, 0, filters + 1)
    steps = np.min(mask[:, None, :] + places[None, :, :], axis=2)
    return orders, np.minimum(steps, filters + 1)


def _audit(names: str):
    orders, steps = removing_steps(len(names))
    labels = np.array(["".join(names[i] for i in order) for order in orders])
    n_orders, n = orders.shape

    def run(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        masks, weights = counts["mask"].to_numpy(), counts[["documents", "good", "toxic"]].to_numpy()
        by_step = np.zeros((n_orders, n + 2, 3), dtype=np.int64)
        np.add.at(by_step, (np.arange(n_orders)[None, :], steps[masks]), weights[:, None, :])
        total = weights[:, 0].sum()
        out = []
        for step in range(1, n + 1):
            used = orders[:, step - 1]
            fails = masks[:, None] >> used[None, :] & 1
            removed = by_step[:, step]
            out.append(pd.DataFrame({
                "filter_order": labels, "step": step, "filter": used,
                "kept": total - by_step[:, :step + 1, 0].sum(axis=1), "removed": removed[:, 0],
                "redundant": (weights[:, :1] * fails * (steps[masks] < step)).sum(axis=0),
                "unique_fails": (weights[:, :1] * (masks[:, None] == 1 << used[None, :])).sum(axis=0),
                "good_lost": removed[:, 1], "toxic_lost": removed[:, 2]}))
        rows = pd.concat(out, ignore_index=True)
        rows["shapley"] = rows.groupby("filter")["removed"].transform("sum")
        rows["part"] = key[0]
        return rows.drop(columns="filter")
    return run


def filter_interactions(masks: DataFrame, names: str) -> DataFrame:
    """Per part, order of the filters and step: what that step's filter does there.

    ``masks``: part, mask (bit i set if filter ``names[i]`` fails), documents, good and
    toxic (how many); rows may repeat a mask.  Filters are named by one letter each;
    their orders are all listed, so there should be few.  kept: documents after the
    step; removed: by it; redundant: failing its filter but removed before;
    unique_fails: failing no other filter; good_lost, toxic_lost: removed good and toxic
    ones; shapley: removed by its filter over all orders.  Empty input gives no rows.
    """
    columns = ", ".join(f"{name} long" for name in COUNTS)
    counts = masks.groupBy("part", "mask").agg(*[F.sum(name).cast("long").alias(name) for name in ("documents", "good", "toxic")])
    return counts.groupBy("part").applyInPandas(_audit(names), f"part string, filter_order string, step int, {columns}")


def document_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of ``documents`` (doc_id, text, lang) by part and failed filters A to E.

    E fails where a smaller id has the same text; of rows without an id, or with one id
    and the same text, all but one fail it too.  Equal texts fail the same other
    filters, so they are counted before any is moved, and a text that is copied everywhere
    is one row a task.  Null texts count as empty, a null lang as the empty part.
    Labels without a document do not matter; repeated ones count if any says so.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = rows.mapInArrow(_measured, "doc_id long, part string, mask int, content binary")
    flags = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    flag = lambda name: F.coalesce(name, F.lit(0)).alias(f"is_{name}")
    same = (rows.join(flags, "doc_id", "left").select("content", "part", "mask", flag("good"), flag("toxic"), "doc_id")
            .groupBy("content", "part", "mask", "is_good", "is_toxic")
            .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least")))
    # Of all rows of a text only one, with the smallest id, passes filter E.
    first = Window.partitionBy("content").orderBy(F.col("least").isNull(), "least", "part", "is_good", "is_toxic")
    passes = F.when(F.row_number().over(first) == 1, 1).otherwise(0)
    split = F.array(F.struct("mask", F.col("passes").cast("long").alias("n")),
                    F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("passes")).alias("n")))
    return (same.withColumn("passes", passes).select("part", "is_good", "is_toxic", F.inline(split))
            .groupBy("part", "mask")
            .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("is_good")).alias("good"),
                 F.sum(F.col("n") * F.col("is_toxic")).alias("toxic")))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five quality filters interact on all documents, by language."""
    return filter_interactions(document_masks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")), "ABCDE")
