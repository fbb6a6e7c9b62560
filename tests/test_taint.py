"""Taint search against a plain one over the syntax tree.  The sources are made up for the tests."""

from __future__ import annotations

import ast
from collections import deque

import pytest

from cpgspark.operators.extract import CpgBuild
from cpgspark.operators.taint import SINKS, SOURCES, taint_paths
from cpgspark.plans.extraction import decoded_sources
from tests.helpers import build_from_texts, rows_of

READ = {ast.Assign: "value", ast.AnnAssign: "value", ast.AugAssign: "value", ast.Return: "value", ast.Expr: "value",
        ast.If: "test", ast.While: "test", ast.For: "iter", ast.AsyncFor: "iter"}
FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)


def callee(call):
    return getattr(call.func, "id", getattr(call.func, "attr", None))


def own_calls(stmt):
    part = getattr(stmt, READ[type(stmt)]) if type(stmt) in READ else None
    return [n for n in ast.walk(part) if isinstance(n, ast.Call)] if part is not None else []


def plain_taint(text: str) -> set[tuple]:
    """(callee, line, hops) of every tainted sink call."""
    tree = ast.parse(text)
    functions = {}
    for node in ast.walk(tree):
        if isinstance(node, FUNCTIONS):
            functions[node.name] = node  # the last in breadth-first order
    spread: dict = {}
    link = lambda a, b: spread.setdefault(a, []).append(b)

    def returns(function):
        todo, found = list(function.body), []
        while todo:
            node = todo.pop()
            if isinstance(node, ast.Return):
                found.append(node)
            elif not isinstance(node, FUNCTIONS):
                todo += ast.iter_child_nodes(node)
        return found

    def flow(scope, defined):
        def block(stmts):
            for stmt in stmts:
                if isinstance(stmt, (*FUNCTIONS, ast.ClassDef)):
                    continue
                part = getattr(stmt, READ[type(stmt)]) if type(stmt) in READ else None
                used = {n.id for n in ast.walk(part) if isinstance(n, ast.Name) and isinstance(n.ctx, ast.Load)} if part else set()
                if isinstance(stmt, ast.AugAssign) and isinstance(stmt.target, ast.Name):
                    used.add(stmt.target.id)
                for name in used & set(defined):
                    link(defined[name], stmt)
                targets = (stmt.targets if isinstance(stmt, ast.Assign) else
                           [stmt.target] if isinstance(stmt, (ast.For, ast.AsyncFor)) else
                           [stmt.target] if isinstance(stmt, (ast.AnnAssign, ast.AugAssign)) and isinstance(stmt.target, ast.Name) else [])
                for name in (n.id for t in targets for n in ast.walk(t) if isinstance(n, ast.Name) and isinstance(n.ctx, ast.Store)):
                    defined[name] = stmt
                for field in ("body", "orelse", "finalbody"):
                    block(getattr(stmt, field, []))
        block(scope.body)

    flow(tree, {})
    for node in ast.walk(tree):
        if isinstance(node, FUNCTIONS):
            a = node.args
            flow(node, {arg.arg: node for arg in [*a.posonlyargs, *a.args, *a.kwonlyargs, *filter(None, [a.vararg, a.kwarg])]})
    stmts = [node for node in ast.walk(tree) if isinstance(node, ast.stmt)]
    for stmt in stmts:
        for call in own_calls(stmt):
            if callee(call) in functions:
                link(stmt, functions[callee(call)])
                for back in returns(functions[callee(call)]):
                    link(back, stmt)
    hops = {stmt: 0 for stmt in stmts if any((callee(c) or "").startswith(SOURCES) for c in own_calls(stmt))}
    todo = deque(hops)
    while todo:
        at = todo.popleft()
        for other in spread.get(at, []):
            if other not in hops:
                hops[other] = hops[at] + 1
                todo.append(other)
    return {(callee(c), c.lineno, c.col_offset, hops[stmt]) for stmt in stmts if stmt in hops for c in own_calls(stmt)
            if (callee(c) or "").startswith(SINKS)}


RECURSIVE = """
import sys
data = input()
def walk(item, depth=0):
    kept = clean(item)
    if depth > 3:
        return kept
    print(kept)
    return walk(kept, depth + 1)
def clean(value):
    return value.strip()
result = walk(data)
for part in result.split():
    emit_row(part, lambda: eval(part))
class Holder:
    text = open('x').read()
    print(text)
    def show(self):
        try:
            x = load_it()
        except ValueError:
            print(x)
        total: int = 0
        total += len(x)
        while render_page(total):
            print(print(total))
async def unrelated(a):
    print(a)
    return getattr(a, 'b')
z = obj.unrelated(1)
exec(z)
"""


def found(build):
    ids = {r["node_id"]: (r["file_path"], r["col_start"]) for r in rows_of(build.nodes) if r["node_type"] == "Call"}
    return {(ids[r["call_id"]][0], r["callee"], r["line_start"], ids[r["call_id"]][1], r["hops"]) for r in rows_of(taint_paths(build))}


def test_recursion_and_scopes(spark):
    files = {"a.py": RECURSIVE, "b.py": "print(1)\n", "c.py": "def f(x):\n    f(x)\n    eval(x)\nf(input())\n", "d.py": "print(input())"}
    want = {(path, *row) for path, text in files.items() for row in plain_taint(text)}
    assert found(build_from_texts(spark, files)) == want and max(row[-1] for row in want) > 3


def test_no_sources_no_rows(spark):
    build = build_from_texts(spark, {"a.py": "print(input())\n"})
    assert rows_of(taint_paths(build, sources=())) == [] and rows_of(taint_paths(build, sinks=())) == []


def test_corpus(spark, data_root):
    decoded = decoded_sources(spark, f"{data_root}/sf0.01")
    want = set()
    for row in decoded.where("text is not null").collect():
        try:
            want |= {(row.file_path, *found) for found in plain_taint(row.text)}
        except SyntaxError:
            continue
    assert want and found(CpgBuild(decoded)) == want
