"""Graph extraction: golden IDs, edge rules and the mutation scenarios."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cpgspark.operators import extract
from tests.helpers import build_from_texts, rows_of

SAMPLE = '''def total(prices):
    amount = 0
    for price in prices:
        amount = amount + tax(price)
    return amount

def tax(price):
    return price

class Basket:
    def pay(self, card):
        while card:
            card = total(card)
'''

# Kind, scope and index of each kept node in source order, read off by hand.
PLACES = [
    ("Module", "", 0), ("FunctionDef", "", 0), ("Assign", "total", 0), ("For", "total", 0), ("Assign", "total", 1),
    ("Call", "total", 0), ("Return", "total", 0), ("FunctionDef", "", 1), ("Return", "tax", 0), ("ClassDef", "", 0),
    ("FunctionDef", "Basket", 0), ("While", "Basket.pay", 0), ("Assign", "Basket.pay", 0), ("Call", "Basket.pay", 0),
]


def _id(*parts):
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()[:24]


GOLDEN_NODES = [(kind, scope, at, _id("shop.py", scope, kind, at)) for kind, scope, at in PLACES]


def _edges(build, edge_type=None):
    df = build.edges if edge_type is None else build.edges.where(F.col("edge_type") == edge_type)
    return rows_of(df)


def _pairs(build, edge_type):
    return sorted((e["source_node_id"], e["target_node_id"]) for e in _edges(build, edge_type))


def test_golden_node_ids(spark):
    build = build_from_texts(spark, {"shop.py": SAMPLE})
    got = sorted((r["node_type"], r["scope"], r["sibling_index"], r["node_id"]) for r in rows_of(build.nodes))
    assert got == sorted(GOLDEN_NODES)


def test_golden_edges(spark):
    build = build_from_texts(spark, {"shop.py": SAMPLE})
    ids = [n[3] for n in GOLDEN_NODES]

    def pairs(spec):
        return sorted((ids[a], ids[b]) for a, b in spec)

    assert _pairs(build, "AST") == pairs([(0, 1), (1, 2), (1, 3), (3, 4), (4, 5), (1, 6), (0, 7), (7, 8), (0, 9),
                                          (9, 10), (10, 11), (11, 12), (12, 13)])
    # Statements in a row, then each loop into its body and back.
    assert _pairs(build, "CFG") == pairs([(1, 7), (7, 9), (2, 3), (3, 6), (3, 4), (4, 3), (11, 12), (12, 11)])
    assert _pairs(build, "CALL") == pairs([(5, 7), (13, 1)])
    dfg = sorted((e["source_node_id"], e["target_node_id"], e["dfg_variable"]) for e in _edges(build, "DFG"))
    flows = [(1, 3, "prices"), (2, 4, "amount"), (3, 4, "price"), (4, 6, "amount"), (7, 8, "price"), (10, 11, "card"),
             (10, 12, "card")]
    assert dfg == sorted((ids[a], ids[b], name) for a, b, name in flows)
    by_id = {e["edge_id"] for e in _edges(build)}
    assert {_id("AST", ids[0], ids[1], None), _id("DFG", ids[2], ids[4], "amount")} <= by_id


def test_golden_metadata_and_summary(spark):
    build = build_from_texts(spark, {"shop.py": SAMPLE})
    meta = rows_of(build.file_metadata)[0]
    assert (meta["loc"], meta["num_nodes"], meta["num_edges"]) == (13, 14, 30)
    assert meta["file_hash"] == hashlib.sha256(SAMPLE.encode()).hexdigest()
    summary = rows_of(build.run_summary)[0]
    assert summary == {"files_parsed": 1, "files_failed": 0, "nodes": 14, "edges": 30,
                       "ast_edges": 13, "cfg_edges": 8, "dfg_edges": 7, "call_edges": 2}


def _counts(build, path):
    meta = {r["file_path"]: r for r in rows_of(build.file_metadata)}[path]
    per_type = {t: 0 for t in ("AST", "CFG", "DFG", "CALL")}
    for e in _edges(build):
        if e["file_path"] == path:
            per_type[e["edge_type"]] += 1
    return meta["loc"], meta["num_nodes"], meta["num_edges"], per_type


def test_mutation_scenarios(spark):
    tc1 = SAMPLE + "\n\ndef new_function():\n    return 42\n"
    tc2 = SAMPLE + "\n\nclass NewClass:\n    def method(self):\n        pass\n"
    tc3 = "".join(f"# comment {i}\n" for i in range(10)) + SAMPLE
    tc5 = tc1 + "\ndef caller():\n    new_function()\n"
    build = build_from_texts(spark, {"base.py": SAMPLE, "tc1.py": tc1, "tc2.py": tc2,
                                     "tc3.py": tc3, "tc5.py": tc5})
    base = _counts(build, "base.py")

    def delta(path):
        loc, nodes, edges, per = _counts(build, path)
        return loc - base[0], nodes - base[1], edges - base[2], {t: per[t] - base[3][t] for t in per}

    assert delta("tc1.py") == (4, 2, 3, {"AST": 2, "CFG": 1, "DFG": 0, "CALL": 0})
    assert delta("tc2.py") == (5, 2, 3, {"AST": 2, "CFG": 1, "DFG": 0, "CALL": 0})
    assert delta("tc3.py") == (10, 0, 0, {"AST": 0, "CFG": 0, "DFG": 0, "CALL": 0})
    assert delta("tc5.py") == (7, 4, 7, {"AST": 4, "CFG": 2, "DFG": 0, "CALL": 1})


def test_line_shift_keeps_ids_and_moves_spans(spark):
    shifted = "".join(f"# c{i}\n" for i in range(10)) + SAMPLE
    build = build_from_texts(spark, {"a.py": SAMPLE, "b.py": shifted})
    nodes = rows_of(build.nodes)
    a = {(n["scope"], n["node_type"], n["sibling_index"]): n for n in nodes if n["file_path"] == "a.py"}
    b = {(n["scope"], n["node_type"], n["sibling_index"]): n for n in nodes if n["file_path"] == "b.py"}
    assert a.keys() == b.keys()
    for k, n in a.items():
        shift = 0 if n["node_type"] == "Module" else 10
        assert b[k]["line_start"] == n["line_start"] + shift


def test_empty_crlf_and_failures(spark):
    build = build_from_texts(spark, {
        "empty.py": "",
        "lf.py": "x = 1\ny = x\n",
        "crlf.py": "x = 1\r\ny = x\r\n",
        "bad.py": "def f(:\n",
        "bom.py": "\ufeffx = 1\n",
        "binary.py": b"x = '\xff'\n",
        "missing.py": None,
    })
    meta = {r["file_path"]: r for r in rows_of(build.file_metadata)}
    assert (meta["empty.py"]["num_nodes"], meta["empty.py"]["num_edges"], meta["empty.py"]["loc"]) == (1, 0, 0)
    assert meta["lf.py"]["file_hash"] == meta["crlf.py"]["file_hash"]
    assert meta["lf.py"]["num_edges"] == meta["crlf.py"]["num_edges"]
    errors = {r["file_path"]: r["error_type"] for r in rows_of(build.parse_errors)}
    assert errors["bad.py"] == "SyntaxError"
    assert errors["bom.py"] == "SyntaxError"
    assert errors["binary.py"] == "UnicodeDecodeError"
    assert "missing.py" in errors
    failed = set(errors)
    assert not failed & {r["file_path"] for r in rows_of(build.nodes)}
    assert not failed & set(meta)
    outcomes = {r["file_path"]: r["status"] for r in rows_of(build.outcomes)}
    assert outcomes["bad.py"] == "error" and outcomes["lf.py"] == "parsed"


def test_data_flow_rules(spark):
    build = build_from_texts(spark, {
        "square.py": "x = 1\ny = x * x\n",
        "aug.py": "x = 1\nx += 1\n",
        "bridge.py": "x = 1\nprint(x)\ny = 2\n",
        "cls.py": "class C:\n    x = 1\n    y = x\n",
        "exc.py": "try:\n    pass\nexcept E:\n    x = 1\n    y = x\n",
    })
    dfg = rows_of(build.dfg_edges)
    square = [e for e in dfg if e["file_path"] == "square.py"]
    assert len(square) == 2 and len({e["edge_id"] for e in square}) == 1
    aug = [e for e in dfg if e["file_path"] == "aug.py"]
    assert len(aug) == 1 and aug[0]["dfg_variable"] == "x"
    assert not [e for e in dfg if e["file_path"] in ("bridge.py", "cls.py", "exc.py")]
    cfg = rows_of(build.cfg_edges)
    assert len([e for e in cfg if e["file_path"] == "bridge.py"]) == 1
    assert len([e for e in cfg if e["file_path"] == "cls.py"]) == 1


def test_calls_and_ordinals(spark):
    build = build_from_texts(spark, {
        "ifexp.py": "y = f() if c else g()\n",
        "method.py": "class A:\n    def f(self):\n        return 1\ndef f():\n    return 2\nf()\n",
        "deco.py": "@d()\ndef fn():\n    h()\n",
    })
    nodes = rows_of(build.nodes)
    calls = {n["node_id"] for n in nodes if n["node_type"] == "Call"}
    cfg = rows_of(build.cfg_edges)
    assert not [e for e in cfg if e["source_node_id"] in calls or e["target_node_id"] in calls]
    method_id = [n["node_id"] for n in nodes if n["file_path"] == "method.py" and n["scope"] == "A"
                 and n["node_type"] == "FunctionDef"][0]
    call_targets = {e["target_node_id"] for e in rows_of(build.call_edges) if e["file_path"] == "method.py"}
    assert call_targets == {method_id}
    deco = {(n["scope"], n["sibling_index"]): n["line_start"] for n in nodes
            if n["file_path"] == "deco.py" and n["node_type"] == "Call"}
    assert deco == {("fn", 0): 3, ("fn", 1): 1}


def test_line_count_terminators(spark):
    text = "a = 1  # x\x0by\u2028z\n\n"
    build = build_from_texts(spark, {"a.py": text, "b.py": "a = 1"})
    loc = {r["file_path"]: r["loc"] for r in rows_of(build.file_metadata)}
    assert loc == {"a.py": len(text.splitlines()), "b.py": 1}


def test_ast_law_on_corpus(spark, small_dir):
    from cpgspark.plans import extraction
    build = extraction.build_for_commit(spark, small_dir)
    per_file = {r["file_path"]: r for r in rows_of(build.file_metadata)}
    ast_counts = {}
    for e in rows_of(build.ast_edges.groupBy("file_path").count()):
        ast_counts[e["file_path"]] = e["count"]
    for path, meta in per_file.items():
        assert ast_counts.get(path, 0) == meta["num_nodes"] - 1
    again = extraction.build_for_commit(spark, small_dir)
    assert sorted(r["node_id"] for r in rows_of(build.nodes)) == \
        sorted(r["node_id"] for r in rows_of(again.nodes))


def test_endpoints_exist_and_partitioning_does_not_matter(spark, small_dir):
    from cpgspark.plans import extraction
    before = spark.conf.get("spark.sql.shuffle.partitions")

    def snapshot():
        build = extraction.build_for_commit(spark, small_dir)
        nodes = {(r["file_path"], r["node_id"]) for r in rows_of(build.nodes)}
        edges = sorted((r["file_path"], r["edge_id"], r["source_node_id"], r["target_node_id"])
                       for r in rows_of(build.edges))
        return nodes, edges

    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        nodes_a, edges_a = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        nodes_b, edges_b = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert nodes_a == nodes_b and edges_a == edges_b
    for path, _, src, dst in edges_a:
        assert (path, src) in nodes_a and (path, dst) in nodes_a


def test_partitions_grow_with_the_text(spark, monkeypatch):
    texts = {f"pkg/m{i}.py": SAMPLE for i in range(20)}
    few = build_from_texts(spark, texts)
    assert few.syntax.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(extract, "PARTITION_CHARS", len(SAMPLE))
    many = build_from_texts(spark, texts)
    assert many.syntax.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, many.outcomes.collect())) == sorted(map(tuple, few.outcomes.collect()))
