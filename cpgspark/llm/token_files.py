"""Store token ids in compressed bit planes and read them back.

Documents are sorted by id over range partitions and tokenised in order.  Their
ids are cut into blocks of fixed size.  A block is transposed into planes, one
for each bit of its widest id, so that the rarely set high bits stand together,
and each plane is compressed with zstandard.

A chunk holds some tens of blocks with the table of its documents; its index
lists where each block starts in the chunk's bytes and in its ids.  Chunks are
the rows of a Parquet table that Spark writes, so any store that Spark reaches
will do and a lost executor's part is written again.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.llm.storage import read
from cpgspark.llm.tokens import encoder, grouped, tokenizer_file
from cpgspark.session import new_work_dir

BLOCK, CHUNK = 1 << 15, 1 << 20  # ids in a block; a chunk ends with the document that reaches so many
COLUMNS = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.struct([("first", pa.int64()), ("offset", pa.int64()), ("planes", pa.list_(pa.int32()))]))),
    ("data", pa.binary())])
SCHEMA = ("shard int, chunk int, n_ids long, doc_ids array<bigint>, doc_lengths array<bigint>, "
          "blocks array<struct<first: bigint, offset: bigint, planes: array<int>>>, data binary")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed bit planes of up to 2^32-1 ids, lowest bit first."""
    bits = int(ids.max(initial=0)).bit_length()
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(np.packbits((ids >> np.uint32(bit) & np.uint32(1)).astype(np.uint8)).tobytes()) for bit in range(bits)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    ids = np.zeros(n, dtype=np.uint32)
    for bit, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(unpack(plane), np.uint8), count=n).astype(np.uint32) << np.uint32(bit)
    return ids


def encode_chunk(shard: int, chunk: int, docs: list[int | None], parts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(parts), dtype="<u4")
    blocks, data, at = [], [], 0
    for first in range(0, len(ids), BLOCK):
        planes = to_planes(ids[first:first + BLOCK])
        blocks.append({"first": first, "offset": at, "planes": [len(plane) for plane in planes]})
        data += planes
        at += sum(map(len, planes))
    return {"shard": shard, "chunk": chunk, "n_ids": len(ids), "doc_ids": docs, "blocks": blocks,
            "doc_lengths": [len(part) // 4 for part in parts], "data": b"".join(data)}


def decode_chunk(row: dict) -> np.ndarray:
    out = []
    for block in row["blocks"]:
        at, planes = block["offset"], []
        for size in block["planes"]:
            planes.append(row["data"][at:at + size])
            at += size
        out.append(from_planes(planes, min(BLOCK, row["n_ids"] - block["first"])))
    return np.concatenate(out) if out else np.empty(0, np.uint32)


def _chunks(path: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, docs, parts, size = None, 0, [], [], 0
        for batch in batches:
            found = (ids for texts in grouped(batch.column(1)) for ids in encoder(path).all_ids(texts))
            for doc, ids, shard in zip(batch.column(0).to_pylist(), found, batch.column(2).to_pylist()):
                docs.append(doc)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                if size >= CHUNK:
                    yield pa.RecordBatch.from_pylist([encode_chunk(shard, chunk, docs, parts)], COLUMNS)
                    chunk, docs, parts, size = chunk + 1, [], [], 0
        if docs:
            yield pa.RecordBatch.from_pylist([encode_chunk(shard, chunk, docs, parts)], COLUMNS)
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write each text's ids and ``end_id`` to the new folder ``path``, by ascending id.

    Null texts count as empty.  Null ids come first; rows with one id follow by a
    hash of their text, so that many of them can be spread.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text", F.spark_partition_id().alias("shard")))
    ordered.mapInArrow(_chunks(tokenizer_path, end_id), SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            ids = decode_chunk(row).astype("<u4")
            stops = np.cumsum(np.array(row["doc_lengths"], dtype=np.int64))
            starts = stops - row["doc_lengths"]
            yield pa.RecordBatch.from_pydict({
                "shard": [row["shard"]] * len(stops), "chunk": [row["chunk"]] * len(stops), "doc_id": row["doc_ids"],
                "at": starts, "n_tokens": row["doc_lengths"],
                "ids_crc32": [crc32(ids[a:b]) for a, b in zip(starts, stops)]}, pa.schema([
                    ("shard", pa.int32()), ("chunk", pa.int32()), ("doc_id", pa.int64()), ("at", pa.int64()),
                    ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder that ``write_tokens`` wrote: doc_id, start (ids of all
    documents before it), n_tokens and the ids' checksum."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    chunks = stored.select("shard", "chunk", "n_ids")
    # A row for each shard, then one for each chunk of a shard.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before(Window.orderBy("shard"))), F.lit(0)).alias("base"))
    starts = chunks.join(shards, "shard").select("shard", "chunk", (F.col("base") + F.coalesce(
        F.sum("n_ids").over(before(Window.partitionBy("shard").orderBy("chunk"))), F.lit(0))).alias("base"))
    docs = stored.mapInArrow(_documents, "shard int, chunk int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return docs.join(starts, ["shard", "chunk"]).select("doc_id", (F.col("base") + F.col("at")).alias("start"),
                                                        "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' ids, written as bit planes and read back."""
    path = new_work_dir(spark, "token-files")
    write_tokens(read(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_documents(spark, path)
