"""Find stretches of text that repeat with a fixed period, and collapse them.

A run is a stretch of words that repeats its first ``period`` words at least
twice and that no neighbouring word extends.  Runs are found with a dictionary
of basic factors: the words of a text get numbers, then all strings of 2, 4, 8
... words get numbers from the pair of halves they consist of.  Strings of a
length L that recur within 2 L words lie on arithmetic progressions, whose
steps and distances are the periods worth trying; each is then extended as far
as it holds by comparing numbers of ever shorter strings.

Strings that occur once in their text take no part in longer ones, so texts
without repetition cost little more than splitting them into words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
COLUMNS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def _proposals(at: np.ndarray, new: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods suggested by the occurrences ``at`` of strings of ``size`` words.

    ``at`` ascends within each string; ``new`` marks the first occurrence of each.
    Occurrences at most half a string apart form a progression whose step is the
    string's own period; longer periods lead from a progression's last occurrence to
    any of the next one, or from any occurrence to the first of the next.  Strings
    without such a step occur at most four times within twice their length.
    """
    gap = np.diff(at)
    first = np.flatnonzero(np.append(True, new[1:] | (gap > size // 2)))
    last = np.append(first[1:], len(at)) - 1
    steps = first[last > first]
    places, periods = [at[steps]], [gap[steps]]
    member = np.repeat(np.arange(len(first)), last - first + 1)
    after = np.append(~new[first[1:]], False)  # another progression of the same string follows
    ahead = np.flatnonzero(after[member])
    behind = np.flatnonzero(after[member - 1] & (member > 0))
    pairs = [(ahead, first[member[ahead] + 1]), (last[member[behind] - 1], behind)]
    string = np.cumsum(new)
    for hops in (2, 3):
        one = np.flatnonzero((string[hops:] == string[:-hops]) & (member[hops:] != member[:-hops]))
        pairs.append((one, one + hops))
    for one, other in pairs:
        distance = at[other] - at[one]
        fits = distance <= 2 * size
        places.append(at[one][fits])
        periods.append(distance[fits])
    return np.concatenate(places), np.concatenate(periods)


def _extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place where a word equals the one ``period`` words on, around ``at``."""
    n = len(levels[0])
    low, high = at.copy(), at.copy()
    for level in (*range(len(levels)), *reversed(range(len(levels)))):  # rising steps, then falling ones
        names, size = levels[level], 1 << level
        inside = np.flatnonzero(high + period + size <= n)
        equal = names[high[inside]]
        high[inside[(equal >= 0) & (equal == names[high[inside] + period[inside]])]] += size
        inside = np.flatnonzero(low >= size)
        equal = names[low[inside] - size]
        low[inside[(equal >= 0) & (equal == names[low[inside] - size + period[inside]])]] -= size
    return low, high


def find_runs(words: np.ndarray, text: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs of ``least`` or more words, as rows of start, length, period.

    ``words``: a number for each word; ``text``: the number of the text that each
    word belongs to, ascending.  No run crosses texts.
    """
    n = len(words)
    at, keys = np.arange(n), text * (int(words.max(initial=0)) + 1) + words
    levels: list[np.ndarray] = []
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while True:
        size = 1 << len(levels)
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        differs = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.empty(0, bool)
        repeated = ~differs | ~np.append(differs[1:], True) if len(keys) else differs
        at, new = at[repeated], differs[repeated]
        if not len(at):
            break
        names = np.full(n, -1, np.int64)
        names[at] = np.cumsum(new) - 1
        levels.append(names)
        # A run has a string of at least half its least length behind its first period.
        if 4 * size > least:
            place, period = _proposals(at, new, size)
            places.append(place)
            periods.append(period)
        at = np.flatnonzero(names[:n - size] >= 0)
        at = at[(names[at + size] >= 0) & (text[at] == text[at + size])]
        keys = names[at] * n + names[at + size]
    at, period = np.concatenate(places), np.concatenate(periods)
    if not len(at):
        return np.empty((0, 3), np.int64)
    codes = np.unique(period * n + at)
    codes = codes[np.append(True, np.diff(codes) != 1)]  # neighbours with one period belong together
    at, period = codes % n, codes // n
    low, high = _extended(levels, at, period)
    length = high - low + period
    found = np.stack([low, length, period], axis=1)[length >= np.maximum(least, 2 * period)]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # Multiples of a period span the same stretch.
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))] if len(found) else found


def _rows(docs: list, texts: list[bytes], least: int) -> pa.RecordBatch:
    split = [text.split() for text in texts]  # at the six ASCII white space characters
    counts = np.array([len(found) for found in split], dtype=np.int64)
    starts = np.cumsum(counts) - counts
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
    runs = find_runs(words, np.repeat(np.arange(len(docs)), counts), least)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    bounds[-1] = len(runs)
    collapsed = [b" ".join([found[i] for i in np.flatnonzero(kept[start:start + len(found)])] if some else found).decode()
                 for found, start, some in zip(split, starts, np.diff(bounds))]
    of_text = runs[:, 0] - np.repeat(starts, np.diff(bounds))
    spans = pa.StructArray.from_arrays([of_text, runs[:, 1], runs[:, 2]], fields=list(RUN))
    return pa.RecordBatch.from_arrays([
        pa.array(docs, pa.int64()), pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
        pa.array(collapsed, pa.string())], schema=COLUMNS)


def _batches(least: int, chunk: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, held = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= chunk:
                    yield _rows(docs, texts, least)
                    docs, texts, held = [], [], 0
            if docs:
                yield _rows(docs, texts, least)
    return run


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text",
                  chunk_bytes: int = 2 << 20) -> DataFrame:
    """One row per document: doc_id, n_words, its runs in order of start and period, and its text without them.

    ``runs`` has every stretch of at least ``least`` words that repeats with its
    smallest period twice or more.  ``collapsed`` keeps the first period of each run;
    its words are joined by one space.  Words are parted by ASCII white space.
    Texts are handled ``chunk_bytes`` at a time, or one by one where longer.  Null
    and empty texts have no words, no runs and an empty text; null ids stay null;
    repeated rows each give one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(_batches(least, chunk_bytes), SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one and checksums of all runs and of the collapsed text.

    Of runs of one length the one that starts first counts, then that of the
    smallest period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") == 0, "").otherwise(F.concat(F.array_join(lines, "\n"), F.lit("\n")))
    return (periodic_runs(docs)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("best.start")).alias("start"), "best.length",
                    (-F.col("best.period")).alias("period"),
                    F.floor(F.col("best.length") * 1000 / -F.col("best.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
