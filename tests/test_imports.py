"""Imports and calls across files against a plain resolver.  The sources are made up for the tests."""

from __future__ import annotations

import ast
import os

import pytest
from pyspark.sql import functions as F

from cpgspark.operators.extract import CpgBuild
from cpgspark.operators.imports import cross_file_calls, import_graph
from cpgspark.plans import extraction
from cpgspark.sources.discovery import is_excluded
from tests.helpers import build_from_texts, rows_of

ROOTS = ("", "src")
FILES = {
    "main.py": "import os, os.path\nimport lib\nimport lib.tools as t\nfrom lib import tools, start as go, missing\nfrom both import f\n"
               "def run():\n    import lib.tools\n    go()\n    t.work()\n    lib.tools.work()\n    tools.work().more()\n    f()\n    lib.start()\n"
               "    os.path.join()\n    missing()\n    lib.ring()\n    run()\n    lib.hidden()\n    lib.tools.Box.work()\n",
    "src/lib/__init__.py": "from .tools import work as start\nfrom .one import ring\nfrom ..far import *\ndef hidden():\n    pass\n",
    "src/lib/tools.py": "from . import one\nfrom .. import far\nfrom ... import main\nfrom .... import nothing\nfrom .one import inner\n"
                        "class Box:\n    def work(self):\n        pass\ndef work():\n    return one.first()\nasync def work():\n    inner()\n    main.run()\n",
    "src/lib/one.py": "from . import ring\nfrom .one import first as again\ndef first():\n    def inner():\n        pass\n    again()\n"
                      "if first:\n    def inner():\n        pass\n",
    "src/far.py": "try:\n    from both import f\nexcept ImportError:\n    from lib.tools import work as f\nf()\nfrom both import *\n",
    "both.py": "def f():\n    pass\n", "both/__init__.py": "from src.far import f\n", "src/both.py": "def f():\n    pass\n",
    "broken.py": "import lib\ndef (\n", "tests/test_main.py": "from main import run\nrun()\n", "empty.py": "",
}


class Plain:
    """Resolves one name at a time."""

    def __init__(self, files):
        self.files, self.trees = files, {}
        for path, text in files.items():
            try:
                self.trees[path] = ast.parse(text)
            except SyntaxError:
                pass

    def file_of(self, module, importer):
        name = module.lstrip(".")
        dots = len(module) - len(name)
        starts = [list(filter(None, root.split("/"))) for root in ROOTS]
        if dots:
            folder = importer.split("/")[:-1]
            if dots - 1 > len(folder):
                return None
            starts = [folder[:len(folder) - dots + 1]]
        for start in starts:
            parts = start + (name.split(".") if name else [])
            for option in ["/".join([*parts, "__init__.py"])] + (["/".join(parts) + ".py"] if name else []):
                if option in self.files:
                    return option
        return None

    def imports(self, path):
        """(statement, module, name, bound) of every imported name."""
        for node in ast.walk(self.trees.get(path, ast.Module([], []))):
            if isinstance(node, ast.Import):
                yield from ((node, None, a.name, a.asname or a.name) for a in node.names)
            elif isinstance(node, ast.ImportFrom):
                yield from ((node, "." * node.level + (node.module or ""), a.name, a.asname or a.name) for a in node.names)

    @staticmethod
    def inner(module, name):
        return name if module is None else module + ("" if module.endswith(".") else ".") + name

    def graph(self, path):
        named = {}
        for node, module, name, _ in self.imports(path):
            inner = self.inner(module, name)
            chosen = inner if module is None or (name != "*" and self.file_of(inner, path)) else module
            named.setdefault(chosen, set()).add(node)
        return {(path, module, self.file_of(module, path), len(nodes)) for module, nodes in named.items()}

    def functions(self, path, name, seen=()):
        """(file, line) of what ``name`` in a module leads to."""
        if path is None or (path, name) in seen:
            return set()
        own = [n for n in self.trees.get(path, ast.Module([], [])).body
               if isinstance(n, (ast.FunctionDef, ast.AsyncFunctionDef)) and n.name == name]
        if own:
            return {(path, own[-1].lineno)}
        return {found for _, module, what, bound in self.imports(path) if module is not None and what != "*" and bound == name
                for found in self.functions(self.file_of(module, path), what, (*seen, (path, name)))}

    def calls(self, path):
        for call in (n for n in ast.walk(self.trees.get(path, ast.Module([], []))) if isinstance(n, ast.Call)):
            called = ast.unparse(call.func)
            prefix, _, last = called.rpartition(".")
            for _, module, name, bound in self.imports(path):
                found = set()
                if not prefix and bound == called and module is not None and name != "*":
                    found = self.functions(self.file_of(module, path), name)
                elif prefix and bound == prefix and name != "*":
                    found = self.functions(self.file_of(self.inner(module, name), path), last)
                yield from ((path, call.lineno, call.col_offset, *target) for target in found if target[0] != path)


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def placed(build, links):
    """Calls by the places of their nodes."""
    nodes = {r["node_id"]: r for r in rows_of(build.nodes)}
    return {(r["file_path"], nodes[r["source_node_id"]]["line_start"], nodes[r["source_node_id"]]["col_start"], r["target_path"],
             nodes[r["target_node_id"]]["line_start"]) for r in rows_of(links)}


def test_made_up_repository(spark):
    build, plain = build_from_texts(spark, FILES), Plain(FILES)
    files = spark.createDataFrame([(path,) for path in FILES], "file_path string")
    assert as_set(import_graph(build, files)) == set().union(*[plain.graph(path) for path in FILES])
    kept = [path for path in FILES if "__init__" not in path and "test" not in path]
    expected = {c for path in kept for c in plain.calls(path) if c[3] in kept}
    assert placed(build, cross_file_calls(build, files, ~is_excluded(F.col("file_path")))) == expected
    assert {(c[1], c[3]) for c in expected if c[0] == "main.py"} == {
        (8, "src/lib/tools.py"), (9, "src/lib/tools.py"), (10, "src/lib/tools.py"), (11, "src/lib/tools.py"), (13, "src/lib/tools.py"),
        (12, "src/lib/tools.py")}


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_given_tables(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    sources = extraction._sources(spark, folder).where(F.col("repo_commit") == extraction.BASE_COMMIT)
    texts = {r["file_path"]: r["content"] for r in rows_of(extraction.scan_sources(spark, folder).join(sources, "file_path"))}
    decoded = {}
    for path, content in texts.items():
        try:
            decoded[path] = bytes(content).decode()
        except (UnicodeDecodeError, TypeError):
            decoded[path] = "not readable ("
    plain = Plain(decoded)
    kept = {r["file_path"] for r in rows_of(extraction.filter_sources(spark, folder).select("file_path"))}
    assert as_set(extraction.import_graph(spark, folder)) == set().union(*[plain.graph(path) for path in kept])
    build: CpgBuild = extraction.build_for_commit(spark, folder)
    assert placed(build, extraction.cross_file_calls(spark, folder)) == {c for path in kept for c in plain.calls(path) if c[3] in kept}
