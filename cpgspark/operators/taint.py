"""Follow untrusted values from the calls that read them to sensitive calls.

A statement is tainted when what it reads holds a call of a source.  Taint
spreads in three ways, each one hop: along data flow, from a definition to the
statements that use it; along calls, from a statement to the functions it calls,
whose parameters it fills; and along returns, from a return statement to the
statements that call its function.  The fewest hops are found by one
breadth-first search from all sources at once, over all files together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpgspark.operators.extract import FILE_KEY, CpgBuild, latest_definition
from cpgspark.operators.graph_algos import reached_from

SOURCES = ("input", "open", "getattr", "fetch_", "load_")
SINKS = ("eval", "exec", "print", "emit_", "render_")
# The part of a statement that is read when it runs, by its field in the syntax tree.
READ_FIELDS = {"value": ("Assign", "AnnAssign", "AugAssign", "Return", "Expr"), "test": ("If", "While"), "iter": ("For", "AsyncFor")}


def _place(pre: str) -> Column:
    """A statement or function: its file and its position in the syntax tree."""
    return F.struct(*FILE_KEY, F.col(pre).alias("pre"))


def _starts_with_any(name: str, prefixes: Sequence[str]) -> Column:
    matches = [F.startswith(F.col(name), F.lit(prefix)) for prefix in prefixes]
    return F.exists(F.array(*matches), lambda m: m) if matches else F.lit(False)


def read_calls(build: CpgBuild) -> DataFrame:
    """Calls in what statements read: file, stmt_pre, node_id, callee and line."""
    read = F.lit(False)
    for field, kinds in READ_FIELDS.items():
        read = read | ((F.col("stmt_field") == field) & F.col("stmt_kind").isin(*kinds))
    return build.node_rows.where((F.col("kind") == "Call") & read).select(
        *FILE_KEY, "stmt_pre", "node_id", "callee", "line_start")


def taint_links(build: CpgBuild) -> DataFrame:
    """Where taint spreads in one hop, as src and dst."""
    uses = latest_definition(build.flow_rows(expressions=True), "stmt_pre")
    functions = build.function_index.join(
        build.node_rows.select(*FILE_KEY, "node_id", F.col("pre").alias("called_pre")), [*FILE_KEY, "node_id"])
    calls = read_calls(build).join(functions.select(*FILE_KEY, F.col("name").alias("callee"), "called_pre"), [*FILE_KEY, "callee"])
    returns = build.node_rows.where(F.col("kind") == "Return").select(
        *FILE_KEY, F.col("function_pre").alias("called_pre"), F.col("pre").alias("return_pre"))
    links = (uses.select(_place("definer").alias("src"), _place("stmt_pre").alias("dst"))
             .unionByName(calls.select(_place("stmt_pre").alias("src"), _place("called_pre").alias("dst")))
             .unionByName(calls.join(returns, [*FILE_KEY, "called_pre"])
                          .select(_place("return_pre").alias("src"), _place("stmt_pre").alias("dst"))))
    return links.where(F.col("src") != F.col("dst"))


def taint_paths(build: CpgBuild, sources: Sequence[str] = SOURCES, sinks: Sequence[str] = SINKS) -> DataFrame:
    """Calls of sinks in tainted statements, with the fewest hops from a source.

    A call belongs to ``sources`` or ``sinks`` when its name starts with an entry.
    """
    calls = read_calls(build)
    roots = calls.where(_starts_with_any("callee", sources)).select(_place("stmt_pre").alias("node")).distinct()
    tainted = reached_from(roots, taint_links(build)).select("node.*", "hops").withColumnRenamed("pre", "stmt_pre")
    return (calls.where(_starts_with_any("callee", sinks)).join(tainted, [*FILE_KEY, "stmt_pre"])
            .select("file_path", F.col("node_id").alias("call_id"), "callee", "line_start", "hops"))
