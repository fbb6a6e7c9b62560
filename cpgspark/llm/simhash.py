"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A 64-bit fingerprint is the bitwise majority of the hashes of a text's word
shingles; texts whose fingerprints differ in few bits are near duplicates.

Fingerprints that differ in at most d bits agree in at least two of d + 2 bit
blocks, so only those that share two blocks meet.  Within such a bucket, a
table holds each fingerprint's distances to reference fingerprints (pivots).
By the triangle inequality the distance of two fingerprints is at least the
largest difference of their table rows: pairs above the limit are discarded
and the survivors are compared bit by bit.

In a bucket with many fingerprints, such as the variants of a text copied
everywhere, members serve as pivots: those within the limit of a pivot link to
it, and two pivots' groups are searched for one link only if their distances
allow it and no other link joins them yet.  That keeps every component whole
without listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.llm.components import smallest_reachable
from cpgspark.llm.storage import read, saved

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(16)], dtype=np.uint64)
MANY = 256  # fingerprints in a bucket from which members serve as pivots; both ways find the same components


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The majority of the XXH64 hashes (seed 42) of all word shingles, repeats
    included.  A-Z count as a-z, ASCII white space parts words.  Fewer words than
    ``shingle`` make one shingle; no words give 0."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(end + 1 for end in ends)]
    last = min(shingle, len(words)) - 1
    total, n = np.zeros(64, dtype=np.int64), len(words) - last
    for at in range(0, n, 50_000):
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in
                  zip(starts[at:min(n, at + 50_000)], ends[at + last:])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > n, bitorder="little").tobytes(), "little")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", shingle)
                                 for text in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "mark"])
    return run


def _near(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= bits


def _few(group: np.ndarray, marks: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs within groups of few members, for all groups at once."""
    table = np.bitwise_count(marks[:, None] ^ PIVOTS).astype(np.int8)
    at, out = np.arange(len(marks)), []
    for step in range(1, MANY):
        at = at[at < len(marks) - step]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        close = at[np.abs(table[at] - table[at + step]).max(axis=1) <= bits]
        close = close[_near(marks[close], marks[close + step], bits)]
        out.append((close, close + step))
    return tuple(np.concatenate(x) if out else np.empty(0, np.int64) for x in (zip(*out) if out else ((), ())))


def _many(marks: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Positions of pairs that join every component of one large bucket."""
    rest, links, balls = np.arange(len(marks)), [], []
    while len(rest):
        near = _near(marks[rest], marks[rest[0]], bits)
        ball = rest[near]
        balls.append(ball)
        links += [(int(ball[0]), int(x)) for x in ball[1:]]
        rest = rest[~near]
    pivots = marks[[ball[0] for ball in balls]]
    root = np.arange(len(balls))
    for i, ball in enumerate(balls):
        apart = np.bitwise_count(pivots[i + 1:] ^ pivots[i])
        for j in np.flatnonzero(apart <= 3 * bits) + i + 1:
            if root[i] == root[j]:
                continue
            # A link between the groups has both ends this close to the other pivot.
            mine = ball[_near(marks[ball], pivots[j], 2 * bits)]
            other = balls[j][_near(marks[balls[j]], pivots[i], 2 * bits)]
            for x in mine:
                hit = np.flatnonzero(_near(marks[other], marks[x], bits))
                if len(hit):
                    links.append((int(x), int(other[hit[0]])))
                    root[root == root[j]] = root[i]
                    break
    return links


def _linked(bits: int):
    """Links of fingerprints sorted by bucket; a bucket may span batches."""
    def links_of(keys: np.ndarray, marks: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        new = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
        group = np.cumsum(new) - 1
        size = np.bincount(group)[group]
        some = np.flatnonzero((size > 1) & (size <= MANY))
        a, b = _few(group[some], marks[some], bits)
        left, right = [ids[some[a]]], [ids[some[b]]]
        for start in np.flatnonzero(new & (size > MANY)):
            own = slice(start, start + size[start])
            pairs = np.array(_many(marks[own], bits), dtype=np.int64).reshape(-1, 2)
            left.append(ids[own][pairs[:, 0]])
            right.append(ids[own][pairs[:, 1]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            which, part, mark, ident = (batch.column(i).to_numpy() for i in range(4))
            keys = np.stack([which.astype(np.int64), part], axis=1)
            if not len(keys):
                continue
            if held and (keys[-1] == held[-1][0][-1]).all():  # the open bucket goes on
                held.append((keys, mark.view(np.uint64), ident))
                continue
            cut = int(np.flatnonzero((keys != keys[-1]).any(axis=1))[-1]) + 1 if (keys != keys[-1]).any() else 0
            whole = [*held, (keys[:cut], mark[:cut].view(np.uint64), ident[:cut])]
            if sum(len(x[0]) for x in whole):
                yield links_of(*map(np.concatenate, zip(*whole)))
            held = [(keys[cut:], mark[cut:].view(np.uint64), ident[cut:])]
        if held:
            yield links_of(*map(np.concatenate, zip(*held)))
    return run


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                bits: int = 4) -> DataFrame:
    """One row per input row: ``id_col``, mark (the fingerprint as a signed long)
    and component_id, the smallest id reachable over fingerprints that differ in
    at most ``bits`` bits.

    Null texts count as empty; all texts without words share fingerprint 0.  A row
    with a null id gets its fingerprint's component and links nothing itself.  A
    bucket takes about 50 bytes of a task's memory for each distinct fingerprint.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    marks = saved(texts.mapInArrow(_fingerprints(shingle), "id long, mark long"), "fingerprints")
    first = marks.where(F.col("id").isNotNull()).groupBy("mark").agg(F.min("id").alias("id"))
    blocks = [(64 * i // (bits + 2), 64 * (i + 1) // (bits + 2)) for i in range(bits + 2)]
    masks = [sum((1 << b) - (1 << a) for a, b in pair) for pair in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    parts = F.posexplode(F.array(*(F.col("mark").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("which", "part")
    met = first.select(parts, "mark", "id").repartition("which", "part").sortWithinPartitions("which", "part")
    roots = smallest_reachable(met.mapInArrow(_linked(bits), "a long, b long"))
    group = first.join(roots, "id", "left").select("mark", F.coalesce("root", "id").alias("component_id"))
    return marks.join(group, "mark", "left").select(F.col("id").alias(id_col), "mark", "component_id")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.
    Documents without an id stay."""
    dropped = (near_copies(docs, id_col, text_col, **settings).where(F.col(id_col) != F.col("component_id"))
               .select(id_col).distinct())
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its component."""
    found = near_copies(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
