"""Exact deduplication by sorting whole contents.

Two texts are equal when they are the same after deleting all ASCII white
space.  The normalised texts are range-partitioned on splitters that Spark
samples, sorted inside each partition (spilling to disk where needed), and
neighbours are compared in full: the sort leaves equal texts adjacent.

A text that makes up a good part of the corpus would fill one range.  Such
texts also stand out in a sample, so each is dealt over ``spread`` ranges by a
second sort key, and the winners of its ranges are merged by a map-side
combined aggregate.  The sample only decides how rows are spread, never which
row stays, and what is broadcast has at most ``sample_rows / frequent`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.llm.storage import read

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    out = F.coalesce(text, F.lit(""))
    for mark in WHITE_SPACE:
        out = F.replace(out, F.lit(mark), F.lit(""))
    return out


def _frequent_texts(docs: DataFrame, text_col: str, sample_rows: int, frequent: int) -> list[int]:
    """Hashes of the normalised texts seen ``frequent`` times or more in a row sample."""
    sample = docs.select(text_col).sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=7)
    rows = (sample.groupBy(F.xxhash64(without_white_space(F.col(text_col))).alias("h")).count()
            .where(F.col("count") >= frequent)
            .orderBy(F.desc("count"), "h").limit(sample_rows // frequent).collect())
    return [r.h for r in rows]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = 20_000, frequent: int = 40, spread: int = 64) -> DataFrame:
    """One row per input row with the fate of its text.

    Columns: ``id_col``, keep_id (id of the row that stays: the longest original
    text in code points, then the smallest id), group_size, kept, text_sha256 (of
    the normalised text).  Null texts count as empty; a null id loses to any other
    id.  Of rows with the same id and text one is kept.  Empty input gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("_id"), without_white_space(F.col(text_col)).alias("_norm"),
                        F.coalesce(F.length(text_col), F.lit(0)).alias("_chars"))
    hot = _frequent_texts(docs, text_col, sample_rows, frequent)
    is_hot = F.xxhash64("_norm").isin(hot) if hot else F.lit(False)
    # Smallest first: long originals, then small ids, nulls last.
    rank = F.struct((-F.col("_chars")).alias("c"), F.col("_id").isNull().alias("n"), F.col("_id").alias("i"))
    # A constant key would hide from the window that its rows are together already.
    keys = ["_start", "_hash", "_part"] if hot else ["_start", "_hash"]
    dealt = (texts.withColumn("_part", F.when(is_hot, F.pmod(F.xxhash64("_id"), F.lit(spread)))
                              .otherwise(F.lit(-1)))
             .withColumns({"_start": F.substring("_norm", 1, 32), "_hash": F.xxhash64("_norm")})
             .repartitionByRange(*keys))
    same = Window.partitionBy(*keys, "_norm")
    order = same.orderBy(F.desc("_chars"), F.asc_nulls_last("_id"))
    compared = dealt.select(
        "_id", "_part", F.sha2("_norm", 256).alias("text_sha256"),
        F.row_number().over(order).alias("_place"), F.first("_id").over(order).alias("_first"),
        F.count(F.lit(1)).over(same).alias("_size"), F.first("_chars").over(order).alias("_most"))
    if not hot:
        return compared.select(F.col("_id").alias(id_col), F.col("_first").alias("keep_id"),
                               F.col("_size").alias("group_size"), (F.col("_place") == 1).alias("kept"), "text_sha256")
    merged = (texts.where(is_hot)
              .groupBy("_norm").agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("n"))
              .select(F.sha2("_norm", 256).alias("text_sha256"), F.col("best.i").alias("_best"), "n"))
    # Rows with equal ids share a range, so the best row leads exactly one of them.
    return compared.join(F.broadcast(merged), "text_sha256", "left").select(
        F.col("_id").alias(id_col), F.when(F.col("_part") >= 0, F.col("_best")).otherwise(F.col("_first")).alias("keep_id"),
        F.coalesce("n", "_size").alias("group_size"),
        ((F.col("_place") == 1) & ((F.col("_part") < 0) | F.col("_first").eqNullSafe(F.col("_best")))).alias("kept"),
        "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each text, with all its columns.  Of rows with one id and one
    text any may stay."""
    # Plain equality on the same three columns lets both steps share one shuffle of the texts.
    row = ["_sha256", "_none", "_id"]
    of_id = {"_none": F.col(id_col).isNull(), "_id": F.coalesce(F.col(id_col).cast("string"), F.lit(""))}
    kept = mark_copies(docs, id_col, text_col).where("kept").withColumns({"_sha256": F.col("text_sha256"), **of_id}).select(row)
    rows = docs.withColumns({"_sha256": F.sha2(without_white_space(F.col(text_col)), 256), **of_id})
    return rows.join(kept, row, "left_semi").dropDuplicates(row).select(docs.columns)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(read(spark, tables_dir, "documents"))
