"""Pack tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut; all others stay whole.  Pieces are
dealt over groups of bounded size and each group is packed best fit, longest
first.  Dual-feasible functions give a lower bound on a group's number of
sequences: where the packing meets it, it is certified as optimal and final.
Groups with a gap hand the pieces of their emptiest sequences to a common pool;
pools join several groups' pieces and are packed again, keeping the new
packing only where it needs fewer sequences.

Only lengths and positions travel; a text is tokenised once, where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.llm.storage import read, saved
from cpgspark.llm.tokens import encoder, grouped, tokenizer_file

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                           ("ids_crc32", pa.int64())])


def _pieces(path: str, size: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            found = (ids for texts in grouped(batch.column(1)) for ids in encoder(path).all_ids(texts))
            for doc, ids in zip(batch.column(0).to_pylist(), found):
                ids += end
                n, at = len(ids) // 4, 0
                for piece, stop in enumerate(range((n - 1) % size + 1, n + 1, size)):
                    rows.append({"doc_id": doc, "piece": piece, "start": at, "length": stop - at,
                                 "ids_crc32": crc32(memoryview(ids)[4 * at:4 * stop])})
                    at = stop
            if rows:
                yield pa.RecordBatch.from_pylist(rows, PIECE_COLUMNS)
    return run


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """Fewest sequences that can hold the lengths, by dual-feasible functions.

    Each maps a length to a share of a sequence such that pieces which fit
    together never exceed 1, so the shares' sum bounds the number from below.
    """
    have = np.bincount(lengths, minlength=size + 1)[:size + 1]
    x = np.arange(size + 1)
    best = -(-int((have * x).sum()) // size)
    # Pieces beyond size - a fill a sequence, those under a are ignored.
    number, tokens = np.cumsum(have), np.cumsum(have * x)
    a = np.arange(1, size // 2 + 1)
    middle = tokens[size - a] - tokens[a - 1]
    best = max(best, int((number[-1] - number[size - a] - (-middle // size)).max(initial=0)))
    for k in range(1, 21):  # rounded down to k-ths, exact multiples of 1 / (k + 1) kept
        whole = (k + 1) * x % size == 0
        share = np.where(whole, (k + 1) * x * k, (k + 1) * x // size * size * (k + 1))  # in 1 / (size k (k + 1))
        best = max(best, -(-int((have * share).sum()) // (size * k * (k + 1))))
    return best


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """The sequence of each length, longest first into the fullest that has room."""
    bins = np.empty(len(lengths), dtype=np.int64)
    free: list[list[int]] = [[] for _ in range(size + 1)]  # open sequences by room left
    some = n = 0  # some: bit r is set if free[r] has any
    for at in np.argsort(-lengths, kind="stable"):
        length = int(lengths[at])
        fits = some >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            own = free[room].pop()
            if not free[room]:
                some ^= 1 << room
        else:
            room, own, n = size, n, n + 1
        left = room - length
        if left:
            free[left].append(own)
            some |= 1 << left
        bins[at] = own
    return bins, n


def _packed(size: int, release: int, last: bool):
    """Packs one group; state 0 is final, 1 goes on to the next pool."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, n = best_fit(lengths, size)
        old, n_old = np.unique(rows["bin"].to_numpy(), return_inverse=True)[1], rows["bin"].nunique()
        if (rows["bin"] >= 0).all() and n_old <= n:
            bins, n = old, n_old
        state = np.zeros(len(rows), dtype=np.int32)
        if not last and n > lower_bound(lengths, size):
            fill = np.bincount(bins, weights=lengths, minlength=n)
            emptiest = np.argsort(fill, kind="stable")
            taken = np.cumsum(np.bincount(bins, minlength=n)[emptiest]) <= release
            state = np.isin(bins, emptiest[taken & (fill[emptiest] < size)]).astype(np.int32)
        stays = state == 0
        certified = len(np.unique(bins[stays])) <= lower_bound(lengths[stays], size)
        return pd.DataFrame({"row": rows["row"], "length": lengths, "group": key[0], "bin": bins, "state": state,
                             "certified": certified})
    return run


def pack(pieces: DataFrame, size: int = 2048, group_rows: int = 100_000, join: int = 8, rounds: int = 3) -> DataFrame:
    """``pieces`` with sequence_id and offset, where each row goes, and certified: whether
    a lower bound proves that its group's sequences could not be fewer.

    ``pieces`` needs a column length from 1 to ``size``; it should be a written
    table, as it is read several times.  ``group_rows`` bounds what one task holds;
    a group hands on at most a ``join``-th of that.  Equal rows are packed one by
    one.  Empty input gives no rows.
    """
    rows = saved(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-rows.count() // group_rows))
    # A negative bin: not packed yet.
    todo = rows.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"), F.lit(-1).cast("long").alias("bin"))
    done = []
    for turn in range(rounds):
        last = groups == 1 or turn == rounds - 1
        found = saved(todo.groupBy("group").applyInPandas(
            _packed(size, group_rows // join, last), "row long, length long, group long, bin long, state int, certified boolean"), "packed")
        # 8 bits for the round, 31 for the group, 24 for the sequence.
        done.append(found.where("state = 0").select("row", "length", "certified", (
            F.lit(turn << 55) + F.shiftleft("group", 24) + F.col("bin")).alias("sequence_id")))
        if last:
            break
        todo = found.where("state = 1").select("row", "length", F.floor(F.col("group") / join).alias("group"),
                                               (F.shiftleft("group", 24) + F.col("bin")).alias("bin"))
        groups = -(-groups // join)
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    return rows.join(_offsets(placed), "row").drop("row")


def _offsets(placed: DataFrame) -> DataFrame:
    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("row", "certified", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32,
    certified, sequence_id, offset.

    A document is its token ids and ``end_id``.  One longer than ``size`` is cut into
    pieces of ``size``, of which the first may be shorter.  Null texts count as
    empty, null ids stay null, repeated rows are packed each for itself.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return pack(saved(texts.mapInArrow(_pieces(tokenizer_path, size, end_id), PIECE), "tokens"), size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
