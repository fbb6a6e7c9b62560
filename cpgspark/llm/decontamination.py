"""Find benchmark items inside training documents.

Test items are few beside the documents, so they form a BM25 inverted index
and every passage of every document queries it.  Passages are overlapping word
windows, twice as long as the longest item and half a window apart, so each
occurrence lies whole in one of them.  A hit is a passage with enough of the
item's five-word shingles.  From these follows the least score that a hit can
have, and an item's weights are scaled by it: greatest weights by block of
items discard most passages and no hit, and the rest are scored in full and
verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.llm.blockmax import BlockMaxIndex
from cpgspark.llm.storage import read, rows_where
from cpgspark.llm.words import shingles, words

K1, B = 1.2, 0.75
HIT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
HIT_COLUMNS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                         ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
SLICE = 50_000  # words of a text that are looked at together


class ItemIndex:
    """BM25 index of test items; ``items``: (item_id, question, answer).

    ``spread`` gives the number of items that hold a word, out of ``total``.  A
    passage holds an item if it has ``least_overlap`` of the shingles of question
    and answer together, or of the item read as one text.
    """

    def __init__(self, items: list[tuple[int, bytes, bytes]], spread: dict[bytes, int], total: int, mean_words: float,
                 least_overlap: float):
        split = [(item, words(question), words(answer)) for item, question, answer in items]
        split = sorted((x for x in split if x[1] or x[2]), key=lambda x: len(x[1]) + len(x[2]))  # like lengths share blocks
        self.least_overlap = least_overlap
        self.ids = [x[0] for x in split]
        self.parts = [(shingles(question), shingles(answer), shingles(question + answer)) for _, question, answer in split]
        self.longest = max((len(q) + len(a) for _, q, a in split), default=1)
        self.terms: dict[bytes, int] = {}
        rare = []  # whether few items hold the term
        weighted = []
        self.needed = []  # the least score of a hit, where the item scores 1 against itself
        for _, question, answer in split:
            counts, n = Counter(question + answer), len(question) + len(answer)
            weights = {}
            for word, count in counts.items():
                held = spread[word]
                if word not in self.terms:
                    self.terms[word] = len(self.terms) + 1  # 0: not in any item
                    rare.append(held <= max(2, total // 20))
                weights[self.terms[word]] = (log(1 + (total - held + 0.5) / (held + 0.5)) * count * (K1 + 1)
                                             / (count + K1 * (1 - B + B * n / mean_words)))
            own = sum(weights.values())
            shares = {word: weights[self.terms[word]] / own / count for word, count in counts.items()}
            absent = max(most_absent(parts, shares, least_overlap) for parts in ([question, answer], [question + answer]))
            self.needed.append(max(1 - absent, min(weights.values()) / own))
            weighted.append({term: weight / own / self.needed[-1] for term, weight in weights.items()})
        self.index = BlockMaxIndex(weighted, len(self.terms) + 1, max(8, -(-len(split) // 32)))
        # Frequent words bound a score by what they add to an item at most, however often a passage has them.
        is_rare = np.r_[False, np.array(rare, dtype=bool)]
        self.most = np.where(is_rare[:, None], self.index.most, 0)
        self.is_rare = is_rare
        others = [sum(w for t, w in item.items() if not is_rare[t]) for item in weighted]
        size = self.index.block
        self.others = np.array([max(others[at:at + size]) for at in range(0, len(others), size)], dtype=np.float32)

    def search(self, text: bytes) -> dict[int, tuple[float, float, float, float]]:
        """Verified items of a text: overlap, score, question and answer overlap by item."""
        found = words(text)
        hits: dict[int, tuple[float, float, float, float]] = {}
        for at in range(0, max(1, len(found) - self.longest), SLICE):  # slices overlap by one item's length
            self._search(found[at:at + SLICE + self.longest], hits)
        return hits

    def _search(self, found: list[bytes], hits: dict[int, tuple[float, float, float, float]]) -> None:
        terms = np.fromiter(map(self.terms.get, found, repeat(0)), dtype=np.int32, count=len(found))
        places = np.flatnonzero(self.is_rare[terms])
        if not len(places) and (self.others < 1 - 1e-2).all():  # else an item of frequent words may be here
            return
        sums = np.concatenate([np.zeros((1, self.most.shape[1]), np.float32), np.cumsum(self.most[terms[places]], axis=0, dtype=np.float32)])
        starts = np.arange(0, max(1, len(found) - self.longest), self.longest)
        edges = np.searchsorted(places, [starts, starts + 2 * self.longest])
        bound = sums[edges[1]] - sums[edges[0]] + self.others
        for start in starts[(bound >= 1 - 1e-2).any(axis=1)]:
            own = slice(start, start + 2 * self.longest)
            distinct = np.unique(terms[own])
            distinct = distinct[distinct > 0]
            runs = None
            for item, score in self.index.above(distinct, np.ones(len(distinct), np.float32), 1 - 1e-4):
                runs = shingles_of_all_lengths(found[own]) if runs is None else runs
                (q, n_q), (a, n_a), (both, n_both) = ((len(part & runs), len(part)) for part in self.parts[item])
                overlap = max((q + a) / (n_q + n_a), both / n_both)
                if overlap >= self.least_overlap - 1e-9 and overlap > hits.get(item, (0,))[0]:
                    hits[item] = (overlap, min(1.0, score * self.needed[item]), q / n_q if n_q else 1.0, a / n_a if n_a else 1.0)


def most_absent(parts: list[list[bytes]], weight: dict[bytes, float], least_overlap: float) -> float:
    """The greatest weight of words that can be absent where ``least_overlap`` of the parts' shingles are present.

    A word is absent only if all shingles over it are.  ``best`` holds the greatest
    weight by the length of the run of absent shingles so far, up to five, and by
    their number; shingles before and behind a part count as absent at no cost.
    """
    free = int(sum(len(shingles(part)) for part in parts) * (1 - least_overlap) + 1e-9)
    best = np.zeros((6, free + 1))
    for part in parts:
        most = best.max(axis=0)
        best = np.full((6, free + 1), -np.inf)
        best[5] = most
        seen = set()
        for at, word in enumerate(part):
            run = b" ".join(part[at:at + 5])
            cost = int(at < max(1, len(part) - 4) and run not in seen)
            seen.add(run)
            more = np.full((6, free + 1), -np.inf)
            more[0] = best.max(axis=0)
            more[1:, cost:] = best[:-1, :free + 1 - cost]
            more[5, cost:] = np.maximum(more[5, cost:], best[5, :free + 1 - cost]) + weight[word]
            best = more
    return float(best.max())


def shingles_of_all_lengths(found: list[bytes]) -> set[bytes]:
    """Runs of one to five words: questions and answers under five words are one shorter run."""
    return set().union(*({b" ".join(found[at:at + n]) for at in range(len(found) - n + 1)} for n in range(1, 6)))


def _searched(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            rows = [{"doc_id": doc, "item_id": items.ids[item], "score": score, "question_overlap": question,
                     "answer_overlap": answer}
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for item, (_, score, question, answer) in items.search(text.as_py() or b"").items()]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, HIT_COLUMNS)
    return run


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words(q.as_py()) + words(a.as_py()) for q, a in zip(batch.column(1), batch.column(2))]
        yield pa.RecordBatch.from_pydict({"item_id": batch.column(0), "n": [len(x) for x in found], "words": [list(set(x)) for x in found]},
                                         pa.schema([("item_id", pa.int64()), ("n", pa.int64()), ("words", pa.list_(pa.binary()))]))


def item_indexes(items: DataFrame, least_overlap: float = 0.8, index_items: int = 4_000) -> Iterator[ItemIndex]:
    """Indexes of about ``index_items`` items each, with word counts over all of them.

    ``items``: item_id, question, answer; repeated rows count once.  Items without
    words are left out.  Only one index is held at a time.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("question").cast("binary"), F.col("answer").cast("binary")).distinct()
    split = items.mapInArrow(_words, "item_id long, n long, words array<binary>").where("n > 0")
    total, mean = split.agg(F.count(F.lit(1)), F.avg("n")).first()
    spread = split.select("item_id", F.explode("words").alias("word")).groupBy("word").count()
    parts = max(1, -(-total // index_items))
    for part in range(parts):
        mine = F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part
        held = split.where(mine).select(F.explode("words").alias("word")).distinct().join(spread, "word")
        index = ItemIndex([tuple(map(_plain, row)) for row in items.where(mine).collect()],
                          {bytes(word): n for word, n in held.collect()}, total, mean or 1.0, least_overlap)
        if index.ids:
            yield index


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               least_overlap: float = 0.8) -> DataFrame:
    """(document, item) pairs where a document holds a test item.

    ``items``: item_id, question, answer.  A passage holds an item if it has
    ``least_overlap`` of its five-word shingles, wherever they stand in it.  Returns
    doc_id, item_id, score (BM25 against the item's own) and, as evidence, the
    shares of the question's and of the answer's shingles in the passage.
    Null texts count as empty; an item without words matches nothing, one without
    an answer only by its question.  Repeated documents give repeated rows.  Every
    index of ``item_indexes`` is searched in a pass of its own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string").cast("binary"))
    found = None
    for index in item_indexes(items, least_overlap):
        hits = texts.mapInArrow(_searched(spark.sparkContext.broadcast(index)), HIT)
        found = hits if found is None else found.unionByName(hits)
    return spark.createDataFrame([], HIT) if found is None else found


def _plain(value):
    return bytes(value) if isinstance(value, bytearray) else value


def questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Items (item_id, text) parted before their last sentence: what a model is
    given, and the answer.  A single sentence is all question."""
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    question = F.regexp_extract("text", parts, 1)
    return benchmark.select("item_id", F.when(question == "", F.col("text")).otherwise(question).alias("question"),
                            F.regexp_extract("text", parts, 2).alias("answer"))


def without_items(docs: DataFrame, items: DataFrame, least_overlap: float = 0.8) -> DataFrame:
    """The documents in which ``find_items`` finds no test item."""
    for index in item_indexes(items, least_overlap):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        docs = rows_where(docs, lambda text, shared=shared: not shared.value.search(text or b""))
    return docs


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in the documents."""
    return find_items(read(spark, tables_dir, "documents"), questions_and_answers(read(spark, tables_dir, "benchmark")))
