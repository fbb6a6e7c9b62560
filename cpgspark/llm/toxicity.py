"""Score texts for toxicity by their nearest labelled examples.

Training documents give terms that go with one label: words, and word starts
so that inflected forms count together, each also by whether it makes up a
good part of a text.  Labelled examples become TF-IDF vectors over these terms
in a block-max index, and each document's votes come
from its nearest examples by exact cosine, weighted by distance.  A vote also
counts the examples' base rate, so scores stay calibrated where neighbours are
few or far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.llm.blockmax import BlockMaxIndex
from cpgspark.llm.storage import read, rows_where, saved
from cpgspark.llm.words import shingles, words

PUREST = 0.8  # share of one label, weighed by how rare the label is, from which a term tells
STARTS = (4, 5, 6, 7)  # lengths of word starts, in bytes; they end in * to differ from words
SHARES = (0, 0.005, 0.01)  # of a text's words; a term that makes up the second or third also counts with one or two % behind it


def word_terms(word: bytes) -> list[bytes]:
    return [word, *(word[:n] + b"*" for n in STARTS if len(word) > n)]


def terms_of(found: list[bytes]) -> set[bytes]:
    counts: Counter = Counter()
    for word, count in Counter(found).items():
        for term in word_terms(word):
            counts[term] += count
    return {term + b"%" * level for level, share in enumerate(SHARES) for term, count in counts.items()
            if count >= share * len(found)}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents of each term, once per stretch of documents."""
    schema = pa.schema([("term", pa.binary()), ("docs", pa.int64()), ("toxic", pa.int64())])
    for batch in batches:
        for at in range(0, batch.num_rows, 2_000):
            part = batch.slice(at, 2_000)
            docs, toxic = Counter(), Counter()
            for text, label in zip(part.column(0), part.column(1).to_pylist()):
                terms = terms_of(words(text.as_py()))
                docs.update(terms)
                if label:
                    toxic.update(terms)
            yield pa.RecordBatch.from_pydict({"term": list(docs), "docs": list(docs.values()),
                                              "toxic": [toxic[term] for term in docs]}, schema)


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the least hash of a text's shingles: near copies mostly share it."""
    for batch in batches:
        least = [min((xxhash.xxh64_intdigest(run) >> 1 for run in shingles(words(text.as_py()))), default=0)
                 for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], [*batch.schema.names, "family"])


def telling_terms(train: DataFrame, n_docs: int, n_toxic: int, most: int, least_chi2: float) -> list[tuple[bytes, int]]:
    """Terms whose presence depends on the label by a chi-squared test, with their
    documents.  Those found with both labels are left out: words of the topics and
    copied passages that toxic texts happen to share.  Neither test compares terms,
    so a language with few toxic texts keeps its own."""
    counts = train.select("text", "toxic").mapInArrow(_counted, "term binary, docs long, toxic long")
    total = counts.groupBy("term").agg(F.sum("docs").alias("d"), F.sum("toxic").alias("t")).where("d >= 3")
    share = n_toxic / n_docs
    gap = F.col("t") - F.col("d") * share
    chi2 = gap * gap * n_docs / (F.col("d") * share * (1 - share) * (F.lit(n_docs + 1) - F.col("d")))
    toxic, plain = F.col("t") / n_toxic, (F.col("d") - F.col("t")) / (n_docs - n_toxic)
    pure = F.greatest(toxic, plain) >= PUREST * (toxic + plain)
    rows = total.withColumn("chi2", chi2).where((F.col("chi2") >= least_chi2) & pure).orderBy(F.desc("chi2"), "term").limit(most)
    return [(bytes(row.term), row.d) for row in rows.collect()]


class Vectors:
    """TF-IDF vectors of unit length over the chosen terms."""

    def __init__(self, terms: list[tuple[bytes, int]], n_docs: int):
        self.idf = [log((n_docs + 1) / (held + 1)) + 1 for _, held in terms]
        # By word or word start: the numbers of its terms and the share of the words each asks for.
        self.number: dict[bytes, list[tuple[int, float]]] = {}
        for i, (term, _) in enumerate(terms):
            plain = term.rstrip(b"%")
            self.number.setdefault(plain, []).append((i, SHARES[len(term) - len(plain)]))
        self.heads = {term.rstrip(b"*")[:STARTS[0]] for term in self.number}

    def of(self, text: bytes | None) -> dict[int, float]:
        found = words(text)
        counts: Counter = Counter()
        for word, count in Counter(found).items():
            if word[:STARTS[0]] in self.heads:
                for term in word_terms(word):
                    if term in self.number:
                        counts[term] += count
        vector = {number: (1 if share else 1 + log(count)) * self.idf[number] for term, count in counts.items()
                  for number, share in self.number[term] if count >= share * len(found)}
        norm = sum(weight * weight for weight in vector.values()) ** 0.5
        return {term: round(weight / norm, 6) for term, weight in sorted(vector.items())}


class Neighbours:
    """Labelled examples and the votes they give.  Equal vectors are one example
    with the number of its documents and toxic documents."""

    def __init__(self, vectors: Vectors, examples: list[tuple[int, list[int], list[float], int, int]], k: int, prior: float,
                 both: bool = True):
        self.vectors, self.k, self.prior = vectors, k, prior
        self.both = both  # whether there were examples of either label
        blank = [x for x in examples if not x[1]]
        examples = [x for x in examples if x[1]]
        self.ids = [x[0] for x in examples]
        self.docs, self.toxic = (np.array([x[i] for x in examples], dtype=np.float64) for i in (3, 4))
        self.index = BlockMaxIndex([dict(zip(x[1], x[2])) for x in examples], len(vectors.idf)) if examples else None
        # Texts without any telling term have each other as neighbours.
        self.blank = self._vote(sum(x[4] for x in blank), sum(x[3] for x in blank))

    def _vote(self, toxic: float, all_votes: float) -> float:
        return (toxic + self.prior) / (all_votes + 1)

    def score(self, text: bytes | None) -> tuple[float, list[int]]:
        """Toxicity from 0 to 1 and the nearest examples' document ids."""
        vector = self.vectors.of(text)
        if not vector or self.index is None:
            return self.blank, []
        found, cosine = self.index.nearest(np.fromiter(vector, np.int64), np.fromiter(vector.values(), np.float32), self.k)
        if not len(found):
            return self.blank, []
        votes = self.docs[found] / (0.05 + np.maximum(0, 1 - cosine))
        return (float(self._vote((votes * self.toxic[found] / self.docs[found]).sum(), votes.sum())),
                [self.ids[i] for i in found[:3]])


def fit(spark: SparkSession, train: DataFrame, max_examples: int = 50_000, max_terms: int = 65_536, least_chi2: float = 30.0,
        k: int = 15) -> Neighbours:
    """Fit on ``train``: doc_id, text (binary), toxic (0 or 1, others are ignored).

    Near copies count as one example, toxic if at least half of them are.  The index
    holds at most ``max_examples`` different vectors, those with the most documents
    first, and ``max_terms`` terms; both bounds are beyond what as many labelled
    documents as ``max_examples`` give.  Without training rows every text scores one half.
    """
    train = train.where("toxic IN (0, 1)").select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("long"))
    # The copies of one text would make all of its words look telling.
    first = F.min(F.struct("doc_id", "text")).alias("first")
    train = saved(train.mapInArrow(_families, "doc_id long, text binary, toxic long, family long")
                  .groupBy("family").agg(first, (F.avg("toxic") >= 0.5).cast("long").alias("toxic"))
                  .select("first.doc_id", "first.text", "toxic"), "labelled")
    n_docs, n_toxic = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    telling = telling_terms(train, n_docs, n_toxic, max_terms, least_chi2) if 0 < n_toxic < n_docs else []
    vectors = Vectors(telling, n_docs)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [vectors.of(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0), "terms": [list(v) for v in own], "weights": [list(v.values()) for v in own],
                 "toxic": batch.column(2)},
                pa.schema([("doc_id", pa.int64()), ("terms", pa.list_(pa.int32())), ("weights", pa.list_(pa.float64())),
                           ("toxic", pa.int64())]))

    found = (train.mapInArrow(examples, "doc_id long, terms array<int>, weights array<double>, toxic long")
             .groupBy("terms", "weights").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
             .orderBy(F.desc("n"), F.xxhash64("terms", "weights")).limit(max_examples).collect())
    return Neighbours(vectors, [(r.doc_id, r.terms, r.weights, r.n, r.t) for r in found], k,
                      n_toxic / n_docs if n_docs else 0.5, 0 < n_toxic < n_docs)


def score_texts(docs: DataFrame, neighbours: Neighbours, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score and evidence (ids of the nearest examples) of each row.  Null texts count as empty."""
    model = docs.sparkSession.sparkContext.broadcast(neighbours)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0), "score": [x[0] for x in found], "evidence": [x[1] for x in found]},
                pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("evidence", pa.list_(pa.int64()))]))

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, score double, evidence array<bigint>")


def without_toxic(docs: DataFrame, neighbours: Neighbours, least: float = 0.5) -> DataFrame:
    """The documents that score below ``least``; all of them if the examples had one label only, or none."""
    if not neighbours.both:
        return docs
    model = docs.sparkSession.sparkContext.broadcast(neighbours)
    return rows_where(docs, lambda text: model.value.score(text)[0] < least)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_on_tables(spark: SparkSession, tables_dir: str, max_labels: int = 50_000) -> Neighbours:
    """Fit on at most ``max_labels`` labelled documents that are not held out, chosen by a hash."""
    labels = read(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out("doc_id")).distinct()
    share = min(1.0, max_labels / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(max_labels)
    docs = read(spark, tables_dir, "documents").select("doc_id", F.col("text").cast("binary"))
    return fit(spark, docs.join(F.broadcast(chosen), "doc_id"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents by examples that exclude the held-out ones."""
    found = score_texts(read(spark, tables_dir, "documents"), fit_on_tables(spark, tables_dir))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
