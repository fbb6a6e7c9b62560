"""Reading a source tree, including the files a binary-file scan would skip."""

from __future__ import annotations

import os

from cpgspark.sources import discovery
from cpgspark.sources.filesystem import read_source_tree
from tests.helpers import rows_of


def test_tree_listing_keeps_hidden_underscore_and_empty(spark, tmp_path):
    files = {
        "a.py": b"x = 1\n", "_p.py": b"", "__main__.py": b"print(1)\n", ".ci/c.py": b"y = 2\n",
        "pkg/__init__.py": b"", "pkg/tests/t.py": b"", ".git/hooks/h.py": b"", "notes.md": b"# n\n",
        "deep/er/still/mod.py": b"z = 3\n",
    }
    for rel, body in files.items():
        path = tmp_path / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)
    df = read_source_tree(spark, str(tmp_path), commit="c1")
    got = {r["file_path"]: bytes(r["content"]) for r in rows_of(df)}
    want = {p: b for p, b in files.items() if p.endswith(".py") and not p.startswith(".git/")}
    assert got == want
    kept = {r["file_path"] for r in rows_of(discovery.filter_sources(df, "c1"))}
    assert kept == {"a.py", "_p.py", "__main__.py", ".ci/c.py", "deep/er/still/mod.py"}
    assert os.path.exists(tmp_path / ".git/hooks/h.py")
