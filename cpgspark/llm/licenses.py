"""Find licence notices and identifier tags, and evaluate licence expressions.

One Aho-Corasick automaton finds the words of all notice phrases in a single
pass over a text.  Identifier tags carry expressions such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``; a
shunting-yard parser turns them into postfix order and evaluates how freely
the text may be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.llm.storage import read
from cpgspark.llm.words import words

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
MORE_PHRASES = {
    "apache license": "apache", "permission is hereby granted free of charge": "mit", "mit license": "mit",
    "redistribution and use in source and binary forms": "bsd", "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}
TAG = b"SPDX-License-Identifier:"

# How freely a text may be used, from 0 to 1, by the start of a licence's lower-case identifier.
# The first that fits counts; unknown identifiers get UNKNOWN.
FREEDOM = [
    ("cc0", 1.0), ("public-domain", 1.0), ("unlicense", 1.0), ("mit", 0.9), ("apache", 0.9), ("bsd", 0.9), ("isc", 0.9),
    ("cc-by-nc", 0.2), ("cc-by-nd", 0.2), ("cc-by-sa", 0.5), ("cc-by", 0.8), ("mpl", 0.6), ("lgpl", 0.5), ("gpl", 0.3),
    ("agpl", 0.2), ("reserved", 0.0),
]
UNKNOWN, EXCEPTION = 0.4, 0.1  # WITH adds an exception's freedom

TOKEN = re.compile(rb"\s*(\(|\)|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")
BINDS = {"OR": 1, "AND": 2, "WITH": 3}


def freedom(licence: str) -> float:
    return next((value for start, value in FREEDOM if licence.lower().startswith(start)), UNKNOWN)


def to_postfix(tokens: list[str]) -> list[str] | None:
    """Shunting yard: WITH binds closest, then AND, then OR.  None if malformed."""
    out: list[str] = []
    waiting: list[str] = []
    operand = False  # whether the last token ends an operand
    for token in tokens:
        if token == "(":
            if operand:
                return None
            waiting.append(token)
        elif token == ")":
            if not operand:
                return None
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif token in BINDS:
            if not operand:
                return None
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand = False
        elif operand:
            return None
        else:
            out.append(token)
            operand = True
    if not operand or "(" in waiting:
        return None
    return out + waiting[::-1]


def whole_expression(tokens: list[str]) -> int:
    """Length of the longest start of ``tokens`` that is an expression; what follows is not part of it."""
    depth, operand, longest = 0, False, 0
    for at, token in enumerate(tokens, 1):
        starts = token != ")" and token not in BINDS  # an operand, which must not follow another
        if starts == operand:
            break
        depth += (token == "(") - (token == ")")
        if depth < 0:
            break
        operand = token != "(" and token not in BINDS
        if operand and not depth:
            longest = at
    return longest


def evaluate(tokens: list[str]) -> tuple[set[str], float] | None:
    """Licences of an expression and its freedom: the freer side of OR, the
    stricter side of AND.  None if malformed."""
    postfix = to_postfix(tokens)
    if postfix is None:
        return None
    values: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in BINDS:
            values.append(({token.lower()}, freedom(token)))
            continue
        (names, right), (more, left) = values.pop(), values.pop()
        if token == "WITH":
            values.append((more, min(1.0, left + EXCEPTION)))
        else:
            values.append((names | more, max(left, right) if token == "OR" else min(left, right)))
    return values[0]


def tagged(text: bytes) -> Iterator[tuple[set[str], float]]:
    """Evaluated expressions behind all identifier tags.  An expression ends with
    its line, or before the first word that cannot belong to it."""
    at = text.find(TAG)
    while at >= 0:
        at += len(TAG)
        end = text.find(b"\n", at)
        end = len(text) if end < 0 else end
        tokens, operand, start = [], False, at
        while (match := TOKEN.match(text, start, end)) is not None:
            token = match[1].decode()
            if operand and token != ")" and token not in BINDS:
                break
            operand = token == ")" or token != "(" and token not in BINDS
            tokens.append(token)
            start = match.end()
        if whole := whole_expression(tokens):
            yield evaluate(tokens[:whole])
        at = text.find(TAG, at)


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**BASE_PHRASES, **MORE_PHRASES}.items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def scan(text: bytes) -> dict:
    """Word count, places of base phrases, labels and score of one text."""
    found = words(text)
    line = b" %b " % b" ".join(found)
    places, base, labels = [], set(), set()
    score = 1.0
    for end, (length, label, is_base) in automaton().iter(line.decode("latin-1")):
        labels.add(label)
        if is_base:
            base.add(label)
            places.append(end - length)
    if labels:
        score = min(map(freedom, labels))
    for names, value in tagged(text):
        labels |= names
        score = min(score, value)
    # A place starts with a space; as many words stand before it as spaces.
    before = lambda place: line.count(b" ", 0, place)
    return {"n_words": len(found), "n_base": len(places), "first_word": before(min(places)) if places else None,
            "last_word": before(max(places)) if places else None, "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)), "score": score}


RESULT = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [scan(text.as_py() or b"") for text in batch.column(1)]
        found = pa.RecordBatch.from_pylist(rows, RESULT)
        yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["doc_id", *RESULT.names])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_words, n_base (places of base phrases),
    first_word and last_word (smallest and largest start among them, words from
    0, else null), base_labels, labels (with those of further phrases and of
    identifier tags) and score: how freely the text may be used, by its strictest
    notice, 1 without any.  Null texts count as empty; each row stands alone.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary"))
    return texts.mapInArrow(_scanned, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                      "base_labels string, labels string, score double")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licences(read(spark, tables_dir, "documents"))
