"""Remove long strings that occur earlier in the corpus.

A string of ``size`` bytes goes if it also starts at an earlier place: in a
document with a smaller id, or earlier in its own.  Listing every string of
that size would multiply the corpus, so texts are parsed into phrases first, as
in prefix-free parsing.  A rolling hash picks the trigger of each string, the
least hash among its short substrings; strings with the same trigger in a row
make one phrase, which overlaps the next.  Content alone decides, so repeated
text gives repeated phrases wherever it stands.

1. Of equal phrases, the first in corpus order stays and all others are repeated
   as a whole.  Copies inside one task are settled there and never shuffled.
2. Different phrases with one trigger may still share strings: where copies
   begin, end or differ.  Only those phrases are parsed again in the same way,
   first by longer triggers into phrases of a few strings and then into single
   strings.  A string goes to a task by its own hash, so a passage with many
   surroundings is spread over all tasks.
3. Each document drops the union of its repeated places.

The result is exact but for texts that collide in two 64-bit hashes at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.llm.storage import read, saved

NO_ID = -(1 << 62)
GRAM = 28  # bytes under the rolling hash that picks triggers; strings must be longer
STRETCH = 1 << 20  # bytes that are parsed together
PLACE_BITS = 40  # of a place; a tie-break for documents with one id stands above
BYTE = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(256)], dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15
PHRASE = pa.schema([("trigger", pa.int64()), ("phrase", pa.int64()), ("doc", pa.int64()), ("place", pa.int64()), ("width", pa.int64())])


def _rolling(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes from each place on."""
    def joined(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
        # left covers what stands before right, which covers n bytes.
        size = min(len(left), len(right))
        return left[:size] * np.uint64(pow(FACTOR, n, 1 << 64)) + right[:size]

    part, n, found, done = BYTE[data], 1, None, 0
    while n <= gram:
        if gram & n:
            found = part if found is None else joined(part, found[n:], done)
            done += n
        part, n = joined(part, part[n:], n), 2 * n
    found ^= found >> np.uint64(32)
    found *= np.uint64(FACTOR)
    return found ^ found >> np.uint64(29)


def parse(data: bytes, ends: np.ndarray, size: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Phrases of texts that stand one behind the other, up to ``ends``.

    Returns trigger hash, phrase hash, first string's start and number of strings.
    With a ``gram`` of ``size`` each string is its own trigger and phrase.
    """
    nothing = (np.empty(0, np.int64),) * 4
    if len(data) < size:
        return nothing
    hashes = _rolling(np.frombuffer(data, np.uint8), gram)
    bits = np.uint64(len(data).bit_length())
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)  # the first of equal hashes wins
    span, width = 1, size - gram + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    starts = np.arange(len(least))
    starts = starts[starts + size <= np.repeat(ends, np.diff(ends, prepend=0))[:len(starts)]]
    if not len(starts):
        return nothing
    trigger = (least[starts] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (trigger[1:] != trigger[:-1]) | (starts[1:] != starts[:-1] + 1)])
    count = np.diff(np.r_[first, len(starts)])
    view, begin = memoryview(data), starts[first]
    digest = xxhash.xxh3_64_intdigest
    phrase = np.fromiter((digest(view[a:b]) for a, b in zip(begin.tolist(), (begin + count + size - 1).tolist())),
                         dtype=np.uint64, count=len(begin))
    return hashes[trigger[first]].view(np.int64), phrase.view(np.int64), begin, count


def _stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(doc, place, text) up to about STRETCH bytes; longer texts are cut so that each string is whole in one part."""
    part, length = [], 0
    for batch in batches:
        for doc, tie, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            data = text.as_py()
            for at in range(0, max(1, len(data) - size + 1), STRETCH):
                part.append((doc, tie + at, data[at:at + STRETCH + size - 1]))
                length += len(part[-1][2])
                if length >= STRETCH:
                    yield part
                    part, length = [], 0
    if part:
        yield part


def _parsed(size: int, gram: int = GRAM):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _stretches(batches, size):
            ends = np.cumsum([len(data) for _, _, data in part])
            trigger, phrase, start, width = parse(b"".join(data for _, _, data in part), ends, size, gram)
            if not len(start):
                continue
            own = np.searchsorted(ends, start, side="right")
            doc = np.array([x[0] for x in part], dtype=np.int64)[own]
            place = np.array([x[1] for x in part], dtype=np.int64)[own] + start - np.r_[0, ends][own]
            order = np.lexsort((place, doc, phrase, trigger))
            t, p, d, at = trigger[order], phrase[order], doc[order], place[order]
            new = np.r_[True, (t[1:] != t[:-1]) | (p[1:] != p[:-1])]
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            seen = np.empty(len(order), dtype=bool)
            seen[order] = (d != d[first]) | (at != at[first])
            # Repeated neighbours travel as one; a width below 0 says that they are settled.
            begin = np.flatnonzero(~seen | np.r_[True, ~seen[:-1] | (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + width[:-1])])
            width = np.where(seen[begin], -1, 1) * np.add.reduceat(width, begin)
            trigger = np.where(seen[begin], doc[begin] * 1_000_003 + place[begin], trigger[begin])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (trigger, phrase[begin], doc[begin], place[begin], width)], schema=PHRASE)
    return run


def _parsed_again(size: int, gram: int):
    """Parses the phrases that ``edges`` lists for a text by triggers of ``gram`` bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, tie, text, edges in zip(*(batch.column(i) for i in range(4))):
                tie, data, edges = tie.as_py(), text.as_py(), edges.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(edges)), pa.array([e["place"] for e in edges]),
                     pa.array([data[e["place"] - tie:e["place"] - tie + e["width"] + size - 1] for e in edges], pa.binary())],
                    ["doc", "place", "bytes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _parsed(size, gram)(cut(batches))
    return run


def _kept(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tie, text, spans in zip(*(batch.column(i) for i in (1, 2, 3))):
                data, stop, kept, removed, runs = text.as_py(), 0, [], 0, 0
                for span in sorted(spans.as_py() or (), key=lambda x: x["place"]):
                    start = span["place"] - tie.as_py()
                    end = start + span["width"] + size - 1
                    if start > stop or not runs:
                        kept.append(data[stop:start])
                        runs, removed, stop = runs + 1, removed + end - start, end
                    elif end > stop:
                        removed, stop = removed + end - stop, end
                out.append((len(data), removed, runs, b"".join(kept) + data[stop:]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([x[i] for x in out], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def drop_repeats(docs: DataFrame, size: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (longest removed runs) and kept (the
    remaining bytes, UTF-8 unless a removed run cuts a character) of each row.

    Null texts count as empty, null ids as the smallest.  Rows that share an id
    follow by a hash of their text; equal rows are one document and fare alike.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    # Both joins below ask for the same columns of the texts, so they are shuffled once.
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 20) - 1)), PLACE_BITS).alias("tie"), text.alias("text"))
    phrase = "trigger long, phrase long, doc long, place long, width long"
    here = F.struct("doc", "place")
    same = Window.partitionBy("trigger")
    first = F.first(here).over(Window.partitionBy("trigger", "phrase").orderBy("doc", "place"))
    repeated = (F.col("width") < 0) | (F.col("first") != here)
    span = ("doc", "place", F.abs("width").alias("width"))
    tie = F.col("place") - F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    by_text = lambda rows, name: rows.groupBy("doc", tie.alias("tie")).agg(F.collect_list(F.struct("place", "width")).alias(name))

    def marked(phrases: DataFrame) -> DataFrame:
        """Phrases that are repeated as a whole, and edges: first ones whose trigger has others."""
        marks = phrases.select("trigger", "doc", "place", "width", first.alias("first"), F.min("phrase").over(same).alias("low"),
                               F.max("phrase").over(same).alias("high"))
        return saved(marks.select(*span, repeated.alias("repeated"), (F.col("low") != F.col("high")).alias("edge"))
                     .where("repeated OR edge"), "phrases")

    def again(marks: DataFrame, gram: int) -> DataFrame:
        edges = by_text(marks.where("NOT repeated"), "edges")
        return texts.join(edges, ["doc", "tie"]).select("doc", "tie", "text", "edges").mapInArrow(_parsed_again(size, gram), phrase)

    long = marked(texts.select("doc", "tie", "text").mapInArrow(_parsed(size), phrase))
    short = marked(again(long, size - max(1, (size - GRAM) // 9)))
    strings = again(short, size).withColumn("first", first).where(repeated).select(*span)
    whole = long.where("repeated").unionByName(short.where("repeated")).select("doc", "place", "width")
    spans = by_text(whole.unionByName(strings), "spans")
    return (texts.join(spans, ["doc", "tie"], "left").select("doc", "tie", "text", "spans")
            .mapInArrow(_kept(size), "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all documents lose with strings of 100 bytes that occur earlier."""
    found = drop_repeats(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
