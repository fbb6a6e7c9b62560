"""Multi-hop graph algorithms and similarity, checked against brute force."""

from __future__ import annotations

from collections import deque
from cpgspark.operators.components import links_between_cycles
from cpgspark.operators import similarity as S
from cpgspark.schemas import GRAPH_EDGES, GRAPH_NODES
from cpgspark.session import keep_partitioned
from tests.helpers import rows_of

# A made-up store: two files, nested functions, branches, a call cycle, a
# self-recursive function, module-level roots and a placeholder endpoint.
NODES = [
    ("m1", "Module", None), ("f", "FunctionDef", "f"), ("g", "FunctionDef", "g"),
    ("h", "AsyncFunctionDef", "h"), ("k", "FunctionDef", "k"), ("dead", "FunctionDef", "dead"),
    ("if1", "If", None), ("for1", "For", None), ("inner", "FunctionDef", "inner"), ("try1", "Try", None),
    ("c1", "Call", None), ("c2", "Call", None), ("c3", "Call", None), ("c4", "Call", None),
    ("c5", "Call", None), ("c6", "Call", None), ("ph", None, None),
]
AST = [("m1", "f"), ("m1", "g"), ("m1", "h"), ("m1", "k"), ("m1", "dead"), ("f", "if1"), ("if1", "for1"),
       ("for1", "c1"), ("f", "inner"), ("inner", "try1"), ("inner", "c2"), ("g", "c3"), ("h", "c4"),
       ("m1", "c5"), ("k", "c6"), ("dead", "ph")]
CALLS = [("c1", "g"), ("c2", "h"), ("c3", "f"), ("c4", "h"), ("c5", "f"), ("c6", "dead")]
DFG = [("a", "b", "x"), ("a", "b", "w"), ("b", "c", "y"), ("a", "c", "z"), ("c", "a", "q"), ("d", "d", "v")]


def _frames(spark):
    nodes = spark.createDataFrame(
        [(n, ["CPGNode"] + ([t] if t else []), t, name, "f.py" if t else None, 1, 1, 0, 1, None, "c", "v1", "t")
         for n, t, name in NODES], GRAPH_NODES)
    rows = [(f"e{i}", "AST", s, t, None, "f.py", "c", "v1", "t") for i, (s, t) in enumerate(AST)]
    rows += [(f"k{i}", "CALL", s, t, None, "f.py", "c", "v1", "t") for i, (s, t) in enumerate(CALLS)]
    rows += [(f"d{i}", "DFG", s, t, v, "f.py", "c", "v1", "t") for i, (s, t, v) in enumerate(DFG)]
    return nodes, spark.createDataFrame(rows, GRAPH_EDGES)


def _bfs(adj, start):
    dist, todo = {}, deque([(start, 0)])
    while todo:
        node, d = todo.popleft()
        for nxt in adj.get(node, ()):
            if nxt not in dist:
                dist[nxt] = d + 1
                todo.append((nxt, d + 1))
    return dist


def _brute_owner(node):
    parent = {c: p for p, c in AST}
    kinds = {n: t for n, t, _ in NODES}
    cur = parent.get(node)
    while cur is not None and kinds.get(cur) not in ("FunctionDef", "AsyncFunctionDef"):
        cur = parent.get(cur)
    return cur


def _brute_calls():
    adj = {}
    for site, target in CALLS:
        owner = _brute_owner(site)
        if owner:
            adj.setdefault(owner, set()).add(target)
    return adj


def _jaccard(a, b):
    sa = {x.strip() for x in a.split("\n") if x.strip()}
    sb = {x.strip() for x in b.split("\n") if x.strip()}
    return len(sa & sb) / len(sa | sb)


def test_near_duplicates_against_exact_jaccard(spark):
    base = [f"line_{i} = {i} * factor" for i in range(40)]
    docs = {
        "a.py": "\n".join(base),
        "b.py": "\n".join(base[:39] + ["changed = 1"]),          # 39/41
        "c.py": "\n".join("  " + x + "  " for x in base),          # same set after trimming
        "d.py": "\n".join(base[:20] + [f"other_{i}" for i in range(20)]),
        "e.py": "\n".join(f"unrelated_{i}" for i in range(30)),
        "f.py": "\n\n   \n",                                       # blank only: never compared
    }
    decoded = spark.createDataFrame([(p, t) for p, t in docs.items()], "file_path string, text string")
    got = {(r["path_a"], r["path_b"]): r["similarity"] for r in rows_of(S.near_duplicate_files(decoded))}
    paths = sorted(p for p in docs if p != "f.py")
    for i, a in enumerate(paths):
        for b in paths[i + 1:]:
            sim = _jaccard(docs[a], docs[b])
            if sim >= 0.9:
                assert abs(got[(a, b)] - sim) <= 0.05, (a, b)
            if sim < 0.7:
                assert (a, b) not in got
    identical = rows_of(S.identical_files(spark.createDataFrame(
        [("x.py", "a = 1\n"), ("y.py", "a = 1\n"), ("z.py", "b = 2\n")], "file_path string, text string")))
    assert [(r["paths"], r["copies"]) for r in identical] == [(["x.py", "y.py"], 2)]


def test_levels_do_not_shuffle_the_edge_list(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)], "node int, dst int")
    links = keep_partitioned(edges.repartition("node").distinct())
    frontier = spark.createDataFrame([(1, 2)], "start int, node int")
    plan = frontier.hint("merge").join(links, "node")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_only_links_between_cycles_are_searched(spark):
    # 1 -> 2 -> 3 -> 1 is a cycle, 5 calls itself; 3 -> 4 -> 5 joins them; the others lead in or out.
    links = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 5), (0, 1), (9, 0), (5, 6), (6, 7)]
    left = links_between_cycles(spark.createDataFrame(links, "src int, dst int"))
    assert sorted(map(tuple, left.collect())) == [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 5)]
