"""Periodic runs, filter interactions and BPE against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
from array import array
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from cpgspark.llm.bpe import TreeEncoder, decode_ids, encode_texts
from cpgspark.llm.filter_audit import document_masks, filter_interactions
from cpgspark.llm.periodic_runs import find_runs, periodic_runs
from cpgspark.llm.tokens import Encoder, tokenizer_file

ODD = "text string, doc_id long, runs int, ids string, lang string"


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            stop = at
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop - at + period >= max(least, 2 * period):
                found.setdefault((at, stop - at + period), period)
            at = max(stop, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randrange(12)):
        period = rng.randrange(1, min(len(words), 20) + 2)
        words += (words[-period:] * 40)[:rng.randrange(40)] if rng.random() < 0.6 else [rng.randrange(3) for _ in range(period)]
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_in_repetitive_sequences(least):
    rng = random.Random(least)
    for _ in range(400):
        texts = [repetitive(rng) for _ in range(3)]
        starts = np.cumsum([0, *map(len, texts)])
        want = [(start + int(at), length, period) for at, text in zip(starts, texts)
                for start, length, period in plain_runs(text, least)]
        owner = np.repeat(np.arange(3), [len(text) for text in texts])
        got = find_runs(np.array(sum(texts, []), np.int64), owner, least)
        assert [tuple(row) for row in got.tolist()] == want


def test_documents_lose_their_repetitions(spark):
    song = "la " * 30 + "the end"
    rows = [(song, 1, 0, "", None), (song, 1, 0, "", None), (None, 2, 0, "", None), (" \n", None, 0, "", None),
            ("é x y " * 9, 3, 0, "", None), ("a b c", 4, 0, "", None), ("w " * 50_000, 5, 0, "", None)]
    docs = spark.createDataFrame(rows, ODD)
    got = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs, chunk_bytes=40).collect()}
    assert got == {1: (32, [(0, 30, 1)], "la the end"), 2: (0, [], ""), None: (0, [], ""), 4: (3, [], "a b c"),
                   3: (18, [(0, 18, 2)], "é x y"), 5: (50_000, [(0, 50_000, 1)], "w")}
    assert periodic_runs(docs).count() == len(rows) and periodic_runs(docs.limit(0)).count() == 0


def test_filter_interactions(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long, long + " #", "Short ONE", "", None, "a " * 200, "A B " * 80, long.upper(), long, "|" * 9, "Short ONE"]
    docs = [(text, i, 0, "", (None, "en", "")[i % 3]) for i, text in enumerate(texts)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 14, 1)]

    def fails(i: int, text: str) -> set[str]:
        words = text.split()
        capitals = sum("A" <= c <= "Z" for c in text)
        checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * capitals > 10 * len(text),
                  "D": any(c in "#$%&*|" for c in text), "E": text in [t or "" for t in texts[:i]]}
        return {name for name, failed in checks.items() if failed}

    want, shares = {}, {}
    for part in ("", "en"):
        rows = [(i, fails(i, text or "")) for i, (text, *_, lang) in enumerate(docs) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left, gone = rows, []
            for step, name in enumerate(order, 1):
                out = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shares[part, name] = shares.get((part, name), 0) + len(out)
                want[part, "".join(order), step] = [
                    len(left), len(out), sum(name in row[1] for row in gone), sum(row[1] == {name} for row in rows),
                    sum(i % 2 for i, _ in out), sum(i % 5 == 0 for i, _ in out)]
                gone += out
    masks = document_masks(spark.createDataFrame(docs, ODD).repartition(3),
                           spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
           for r in filter_interactions(masks, "ABCDE").collect()}
    assert got == {key: counts + [shares[key[0], key[1][key[2] - 1]]] for key, counts in want.items()}
    assert filter_interactions(masks.limit(0), "ABCDE").count() == 0


PARTS = ["a", "b", " ", "  ", "\n", "\t", "'s", "'ll", "é", "中", "1", "23", "!", "<|endoftext|>", "<|endof", "\x1c", "\x85", "　",
         "😀", "the", "ing", " th", "\r\n", "\xa0", "Ab", "̀", "՘", ", ", ". ", "...", "?!"]


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", TreeEncoder), ("byte_bpe_50k.json", Encoder), ("word_bpe_49k.json", Encoder)])
def test_ids_equal_those_of_whole_texts(name, kind):
    path = tokenizer_file(name)
    library, encoder = Tokenizer.from_file(path), kind(path, most=100)
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["ab" * 3000, "a" * 5000, "=-" * 99 + "x", "", "".join(rng.choice("abcdeing") for _ in range(9000))]
    want = [array("I", library.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    for at in range(0, len(texts), 500):
        assert encoder.all_ids(texts[at:at + 500]) == want[at:at + 500]


def test_encoded_texts_decode_to_themselves(spark):
    texts = [None, "", "Hello, world!\r\n", "x" * 20_000, "😀 é\x00<|endoftext|>", "Hello, world!\r\n"]
    docs = spark.createDataFrame([(text, i or None, 0, "", "") for i, text in enumerate(texts)], ODD)
    path = tokenizer_file("byte_bpe_50k.json")
    got = decode_ids(encode_texts(docs, path), path).collect()
    assert {r.doc_id: r.text for r in got} == {i or None: text or "" for i, text in enumerate(texts)}
    assert decode_ids(encode_texts(docs.limit(0), path), path).count() == 0
