"""Families of copied files, against similarities of all pairs.  The files are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from cpgspark.operators import similarity
from cpgspark.plans.extraction import decoded_sources
from tests.helpers import rows_of


def lines_of(text: str) -> frozenset:
    return frozenset(line.strip() for line in text.splitlines() if line.strip())


def alike(a: str, b: str) -> float:
    x, y = lines_of(a), lines_of(b)
    return 1.0 if a == b else len(x & y) / len(x | y) if x and y else 0.0


def joined(texts: dict, least: float) -> dict:
    """Each path's smallest path of a group joined by chains of pairs that are at least this similar."""
    root = {path: path for path in texts}
    find = lambda p: p if root[p] == p else find(root[p])
    paths = sorted(texts)
    for i, a in enumerate(paths):
        for b in paths[i + 1:]:
            if alike(texts[a], texts[b]) >= least:
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return {path: find(path) for path in texts}


def check(texts: dict, rows: list[dict]) -> None:
    assert sorted(r["file_path"] for r in rows) == sorted(texts)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    hashes = [digest(text) for text in texts.values()]
    strict = joined(texts, 0.9)
    got = {r["file_path"]: r["cluster_id"] for r in rows}
    for r in rows:
        path = r["file_path"]
        assert r["file_hash"] == digest(texts[path]) and r["copies"] == hashes.count(r["file_hash"])
        assert r["cluster_id"] == got[strict[path]]
        assert r["cluster_files"] == list(got.values()).count(r["cluster_id"])
    for cluster in set(got.values()):  # no family holds together by less than the lower bound
        members = {path: texts[path] for path in texts if got[path] == cluster}
        assert set(joined(members, 0.7).values()) == {cluster}


def test_edited_copies(spark):
    rng = random.Random(2)
    texts = {"empty.py": "", "other/empty.py": "", "blank.py": " \n", "lone.py": "x = 1\n"}
    for family in range(6):
        lines = [f"value_{family}_{i} = {i}" for i in range(60)]
        for copy in range(12):
            edited = lines if copy % 3 else [line if rng.random() > copy / 60 else f"{line} + {copy}" for line in lines]
            texts[f"d{copy}/f{family}.py"] = "\n".join(("  " * (copy % 2)) + line for line in edited)
            if copy % 4 == 0:
                lines = edited  # later copies are copies of copies
    df = spark.createDataFrame(list(texts.items()) + [("undecodable.py", None)], "file_path string, text string")
    check(texts, rows_of(similarity.copy_clusters(df)))
    assert rows_of(similarity.copy_clusters(df.limit(0))) == []


def test_a_large_family_is_not_compared_in_pairs(spark):
    base = [f"line {i}" for i in range(30)]
    df = spark.range(3000).selectExpr("concat('f', id, '.py') AS file_path", f"""concat('{"|".join(base)}', '|own ', id) AS text""")
    df = df.selectExpr("file_path", "translate(text, '|', '\n') AS text")
    sets = similarity.line_sets(df).selectExpr("xxhash64(hashes) AS set_id", "hashes")
    assert similarity.likeness_links(sets).count() < 3 * 20 * 3000 / 10
    assert {r["cluster_files"] for r in rows_of(similarity.copy_clusters(df))} == {3000}


def test_corpus(spark, small_dir):
    decoded = decoded_sources(spark, small_dir)
    texts = {r.file_path: r.text for r in decoded.collect() if r.text is not None}
    check(texts, rows_of(similarity.copy_clusters(decoded)))
