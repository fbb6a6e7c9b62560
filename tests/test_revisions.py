"""Definitions of two commits against plain comparisons.  The sources are made up for the tests."""

from __future__ import annotations

import ast
import hashlib
from collections import Counter, deque

from pyspark.sql import functions as F

from cpgspark.operators import revisions
from cpgspark.operators.extract import CpgBuild
from cpgspark.plans import extraction
from cpgspark.sources.discovery import decode_sources
from tests.helpers import rows_of

FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)
DEFINITIONS = (*FUNCTIONS, ast.ClassDef)


def walk(node, scope="", function=None):
    """(node, scope, nearest function) in pre-order."""
    yield node, scope, function
    inner = f"{scope}.{node.name}".lstrip(".") if isinstance(node, DEFINITIONS) else scope
    for child in ast.iter_child_nodes(node):
        yield from walk(child, inner, node if isinstance(node, FUNCTIONS) else function)


def parsed(files: dict) -> dict:
    trees = {}
    for path, text in files.items():
        try:
            trees[path] = ast.parse(text)
        except (SyntaxError, ValueError):
            pass
    return trees


def plain_impact(old: dict, new: dict) -> set[tuple]:
    trees = {"old": parsed(old), "new": parsed(new)}
    body, callers = {"old": {}, "new": {}}, {}
    for side, texts in (("old", old), ("new", new)):
        for path, tree in trees[side].items():
            if path not in trees["new"]:
                continue
            lines, ranks, key_of, rows = texts[path].split("\n"), Counter(), {}, list(walk(tree))
            for node, scope, _ in rows:
                if isinstance(node, FUNCTIONS):
                    key_of[node] = (path, scope, node.name, ranks[scope, node.name])
                    ranks[scope, node.name] += 1
                    body[side][key_of[node]] = lines[node.lineno - 1:node.end_lineno]
            named = {node.name: node for node in ast.walk(tree) if isinstance(node, FUNCTIONS)}
            for node, _, function in rows:
                if isinstance(node, ast.Call) and function is not None:
                    target = named.get(getattr(node.func, "id", getattr(node.func, "attr", None)))
                    if target is not None:
                        callers.setdefault(key_of[target], set()).add(key_of[function])
    status = {key: "added" if key not in body["old"] else "removed" if key not in body["new"] else "modified"
              for key in {**body["old"], **body["new"]} if body["old"].get(key) != body["new"].get(key)}
    hops, todo = dict.fromkeys(status, 0), deque(status)
    while todo:
        at = todo.popleft()
        for other in callers.get(at, ()):
            if other not in hops:
                hops[other] = hops[at] + 1
                todo.append(other)
    return {(*key, status.get(key, "caller"), n) for key, n in hops.items()}


def plain_ids(old: dict, new: dict) -> set[tuple]:
    trees, ids = {"old": parsed(old), "new": parsed(new)}, {"old": {}, "new": {}}
    for side in ids:
        for path, tree in trees[side].items():
            ordinals, ranks = Counter(), Counter()
            for node, scope, _ in walk(tree):
                if isinstance(node, DEFINITIONS):
                    kind = type(node).__name__
                    text = f"{path}|{scope}|{kind}|{ordinals[scope, kind]}"
                    ids[side][path, scope, kind, node.name, ranks[scope, kind, node.name]] = hashlib.sha256(text.encode()).hexdigest()[:24]
                    ordinals[scope, kind] += 1
                    ranks[scope, kind, node.name] += 1
    held = {node_id: key[3] for key, node_id in ids["old"].items()}
    return {(*key[:4], ids["old"].get(key), node_id, held.get(node_id)) for key, node_id in ids["new"].items()
            if key[0] in trees["old"] and ids["old"].get(key) != node_id and (key in ids["old"] or node_id in held)}


def build_of(spark, old: dict, new: dict) -> CpgBuild:
    rows = [(commit, path, bytearray(text.encode())) for commit, files in (("old", old), ("new", new)) for path, text in files.items()]
    return CpgBuild(decode_sources(spark.createDataFrame(rows, "repo_commit string, file_path string, content binary")))


BEFORE = """
@wrap(top())
def low(x):
    return x
def low(x):
    return x + 1
class Box:
    def low(self):
        return middle()
    async def gone(self):
        return low(1)
def middle():
    def inner():
        return low(2) + alone()
    return inner()
def top():
    return middle() + top()
def alone():
    return 0
low(3)
"""
AFTER = "# comment\n\n" + BEFORE.replace("x + 1", "x + 2").replace("return 0", "return 5").replace("    async def gone(self):\n        return low(1)\n", "").replace(
    "class Box:\n", "class Box:\n    def first(self):\n        return alone()\n") + "def last():\n    return 1\n"
OLD = {"a.py": BEFORE, "b.py": "def f(:\n", "c.py": "def f():\n    return 1\n", "same.py": BEFORE, "d.py": "def f(): g()\ndef g(): pass\n"}
NEW = {"a.py": AFTER, "b.py": "def f():\n    pass\n", "c.py": "def f(:\n", "same.py": "# only a comment\n" + BEFORE + "def added(): pass\n",
       "d.py": "def g(): pass\ndef f(): g()\n", "new.py": "def f(): f()\n"}


def test_impact(spark):
    got = {tuple(r.values()) for r in rows_of(revisions.change_impact(build_of(spark, OLD, NEW), "old", "new"))}
    assert got == plain_impact(OLD, NEW)
    assert {r[4] for r in got} == {"added", "removed", "modified", "caller"} and max(r[5] for r in got) > 1


def test_ids(spark):
    got = {tuple(r.values()) for r in rows_of(revisions.id_stability(build_of(spark, OLD, NEW), "old", "new"))}
    assert got == plain_ids(OLD, NEW)
    assert {r[0] for r in got} == {"a.py", "d.py"}  # comments and appended functions change no ID


def test_corpus(spark, small_dir):
    def texts(commit):
        rows = extraction.decoded_sources(spark, small_dir, commit).where(F.col("text").isNotNull()).collect()
        return {r.file_path: r.text for r in rows}
    old, new = texts(extraction.BASE_COMMIT), texts(extraction.LATER_COMMIT)
    assert {tuple(r.values()) for r in rows_of(extraction.change_impact(spark, small_dir))} == plain_impact(old, new)
    assert {tuple(r.values()) for r in rows_of(extraction.id_stability(spark, small_dir))} == plain_ids(old, new)
