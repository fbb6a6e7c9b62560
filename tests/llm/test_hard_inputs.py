"""Inputs that once hung an operator, changed its result or lost documents.  All are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from cpgspark.llm import chat, licenses, packing, secrets, toxicity


def test_long_malformed_licence_expressions_take_linear_time():
    start = time.time()
    for text in ("( " * 200_000, "MIT OR " * 100_000 + "(", "MIT ) " * 100_000):
        list(licenses.tagged(b"SPDX-License-Identifier: " + text.encode()))
    assert time.time() - start < 20


def test_the_longest_start_that_is_an_expression():
    rng = random.Random(1)
    for _ in range(3000):
        tokens = [rng.choice(["MIT", "ISC", "(", ")", "AND", "OR", "WITH"]) for _ in range(rng.randrange(9))]
        want = max((n for n in range(1, len(tokens) + 1) if licenses.to_postfix(tokens[:n]) is not None), default=0)
        assert licenses.whole_expression(tokens) == want, tokens


PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def test_licence_phrases_against_a_plain_search():
    rng = random.Random(2)
    for _ in range(400):
        text = "".join(rng.choice(["cc", "by", "General", "public", "license", "all", "RIGHTS", "reserved", "é"]) + rng.choice([" ", "-", ", ", "\n", ""])
                       for _ in range(rng.randrange(40)))
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[i:i + len(phrase)]) == phrase]
        got = licenses.scan(text.encode())
        assert (got["n_words"], got["n_base"], got["base_labels"]) == (len(words), len(places), ",".join(sorted({x for _, x in places})))
        assert (got["first_word"], got["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_repeated_and_circular_messages(spark):
    chain = [("t", i, i - 1 if i else None, "user", f"m{i}", 1.0) for i in range(8)] * 2
    ring = [("t", 20, 22, "user", "a", 9.0), ("t", 21, 20, "user", "b", 9.0), ("t", 22, 21, "user", "c", 9.0), ("t", 23, 20, "user", "d", 9.0)]
    lone = [("only ring", 1, 1, "user", "x", 1.0), (None, 1, None, "user", "x", 1.0), ("t", None, None, "user", "x", 99.0)]
    df = spark.createDataFrame(chain + ring + lone, "tree string, id long, parent long, role string, text string, score double")
    got = sorted((r.tree, r.position, r.text) for r in chat.best_branches(df).collect())
    assert got == [("t", i, f"m{i}") for i in range(8)]


def test_packings_are_certified(spark):
    rng = np.random.default_rng(0)
    lengths = [int(x) for x in rng.integers(1, 60, 4000)] + [64] * 50
    df = spark.createDataFrame([(n,) for n in lengths], "length long")
    for group_rows in (10_000, 500):
        rows = packing.pack(df, size=64, group_rows=group_rows).collect()
        number = len({r.sequence_id for r in rows})
        assert len(rows) == len(lengths)
        if all(r.certified for r in rows) and group_rows > len(lengths):
            assert number == packing.lower_bound(np.array(lengths), 64)
    thirds = packing.pack(spark.createDataFrame([(33,)] * 4, "length long"), size=64).collect()
    assert all(r.certified for r in thirds) and len({r.sequence_id for r in thirds}) == 4
    # 5 pieces of 26 fill 3 sequences of 64, which no bound below 3 allows.
    assert {r.certified for r in packing.pack(spark.createDataFrame([(26,)] * 5, "length long"), size=64).collect()} == {True}


def test_scores_do_not_depend_on_the_order_of_labels(spark):
    rng = random.Random(4)
    plain, nasty = [[f"{kind}{i}" for i in range(60)] for kind in ("calm", "vile")]
    rows = [(i, bytearray(" ".join(rng.choices(plain, k=30) + (rng.choices(nasty, k=6) if i % 3 == 0 else [])).encode()), int(i % 3 == 0))
            for i in range(240)]
    rows += [(1000 + i, rows[i][1], 1 - rows[i][2] if i % 2 else rows[i][2]) for i in range(60)]  # copies, some labelled otherwise
    schema = "doc_id long, text binary, toxic int"
    texts = spark.createDataFrame([(i, bytes(text).decode()) for i, text, _ in rows], "doc_id long, text string")
    scores = []
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        model = toxicity.fit(spark, spark.createDataFrame(rows, schema).repartition(seed + 1))
        scores.append(sorted((r.doc_id, r.score) for r in toxicity.score_texts(texts, model).collect()))
    assert [i for i, _ in scores[0]] == [i for i, _ in scores[1]]
    assert [s for _, s in scores[0]] == pytest.approx([s for _, s in scores[1]])


@pytest.mark.parametrize("label", [None, 0, 1])
def test_without_both_labels_all_documents_stay(spark, label):
    rows = [] if label is None else [(i, bytearray(f"text {i}".encode()), label) for i in range(9)]
    model = toxicity.fit(spark, spark.createDataFrame(rows, "doc_id long, text binary, toxic int"))
    docs = spark.createDataFrame([(1, "text one"), (2, None)], "doc_id long, text string")
    assert toxicity.without_toxic(docs, model).count() == 2


KINDS = {"assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "AKIA[A-Z0-9]+",
         "hex": "[0-9a-f]+"}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def test_secrets_against_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["password", "API_KEY", "token", ": ", "='", '" = "', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", " ", "\n", "é", "xyz-"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(30))), "s") for i in range(300)]
    want = {}
    for i, text, _ in rows:
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, text, re.ASCII) if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind]]
        want[i] = {name for *_, name in spans}
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), repo_col="source", owner_col="source")
    found = {r.doc_id: {f"{s.kind}:{s.start}:{s.end}" for s in r.spans} for r in got.collect()}
    assert all(want[i] <= found.get(i, set()) for i in want)
