"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on what its predecessor
kept; ``run`` writes its result as Parquet and reads it back for the next one.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cpgspark.llm import decontamination, exact_dedup, packing, simhash, toxicity
from cpgspark.llm.storage import read, saved
from cpgspark.llm.tokens import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, toxicity.fit_on_tables(spark, tables_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.without_near_copies(docs, shingle=4, bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    items = decontamination.questions_and_answers(read(spark, tables_dir, "benchmark"))
    return decontamination.without_items(docs, items)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the documents that pass all stages stands in the sequences."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
