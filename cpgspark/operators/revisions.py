"""Compare the definitions of two commits.

Both commits are built together, so every file version is parsed once.  A
definition at one commit is the same as one at the other when file, scope and name
agree and so does its rank among the definitions that share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpgspark.functions.jsonfields import computed_once
from cpgspark.operators.extract import FILE_KEY, FUNCTION_KINDS, CpgBuild
from cpgspark.operators.graph_algos import reached_from
from cpgspark.session import keep_partitioned

FUNCTION_IDENTITY = ("file_path", "scope", "name", "occurrence")


def _parsed(build: CpgBuild, commit: str) -> DataFrame:
    return build.syntax.where((F.col("kind") == "Module") & (F.col("repo_commit") == commit)).select("file_path")


def definitions(build: CpgBuild, kinds: tuple[str, ...], same: tuple[str, ...]) -> DataFrame:
    """Node rows of ``kinds`` with ``occurrence``: the rank, from 0, among those of one
    commit that agree in ``same``."""
    alike = Window.partitionBy(*FILE_KEY, *[name for name in same if name != "file_path"]).orderBy("pre")
    return build.node_rows.where(F.col("kind").isin(*kinds)).withColumn(
        "occurrence", (F.row_number().over(alike) - 1).cast("int"))


def _with_text_hash(functions: DataFrame, decoded: DataFrame) -> DataFrame:
    """``functions`` with a hash of their lines.  Each file's text is split once for all of its functions."""
    spans = functions.groupBy(*FILE_KEY).agg(F.collect_list(F.struct("pre", "line_start", "line_end")).alias("spans"))
    files = computed_once(spans.join(decoded.select(*FILE_KEY, "text"), FILE_KEY), lines=F.split("text", "\n"))
    body = lambda span: F.array_join(F.slice("lines", span.line_start, span.line_end - span.line_start + 1), "\n")
    hashes = F.transform("spans", lambda span: F.struct(span.pre.alias("pre"), F.sha2(body(span), 256).alias("text_hash")))
    return functions.join(files.select(*FILE_KEY, F.inline(hashes)), [*FILE_KEY, "pre"])


def change_impact(build: CpgBuild, old: str, new: str) -> DataFrame:
    """Functions added, removed or modified between two commits, and all that call them.

    ``build`` holds both commits.  Only files that parse at ``new`` count.  A function
    is modified when the text of its lines differs, so moved code is not.  ``hops`` is the
    fewest calls, at either commit, from a caller to a changed function.
    """
    functions = definitions(build, FUNCTION_KINDS, FUNCTION_IDENTITY[:3]).join(_parsed(build, new), "file_path", "left_semi")
    functions = keep_partitioned(_with_text_hash(functions, build.decoded).select(
        *FILE_KEY, "pre", "node_id", *FUNCTION_IDENTITY[1:], "text_hash"))
    hash_at = lambda commit: F.max(F.when(F.col("repo_commit") == commit, F.col("text_hash")))
    status = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(F.col("before") != F.col("after"), "modified"))
    changed = keep_partitioned(functions.groupBy(*FUNCTION_IDENTITY).agg(hash_at(old).alias("before"), hash_at(new).alias("after"))
                               .select(F.struct(*FUNCTION_IDENTITY).alias("node"), status.alias("status"))
                               .where(F.col("status").isNotNull()))
    named = lambda at, name: functions.select(*FILE_KEY, F.col(at).alias(f"{name}_{at}"), F.struct(*FUNCTION_IDENTITY).alias(name))
    calls = (build.call_edges.select(*FILE_KEY, F.col("source_node_id").alias("node_id"), F.col("target_node_id").alias("src_node_id"))
             .join(build.node_rows.select(*FILE_KEY, "node_id", F.col("function_pre").alias("dst_pre")), [*FILE_KEY, "node_id"])
             .join(named("node_id", "src"), [*FILE_KEY, "src_node_id"]).join(named("pre", "dst"), [*FILE_KEY, "dst_pre"]))
    reached = reached_from(changed.select("node"), calls.select("src", "dst"))
    return reached.join(changed, "node", "left").select(
        "node.*", F.coalesce("status", F.lit("caller")).alias("status"), "hops").select(*FUNCTION_IDENTITY, "status", "hops")


def id_stability(build: CpgBuild, old: str, new: str) -> DataFrame:
    """Definitions at ``new`` whose node ID changed since ``old``, or belonged to another one then.

    ``build`` holds both commits; files that parse at both count.
    """
    same = ("file_path", "scope", "kind", "name")
    found = definitions(build, (*FUNCTION_KINDS, "ClassDef"), same)
    at = lambda commit: found.where(F.col("repo_commit") == commit)
    before = at(old).select(*same, "occurrence", F.col("node_id").alias("old_id"))
    holders = at(old).select("file_path", F.col("node_id").alias("new_id"), F.col("name").alias("previous_name"), F.lit(True).alias("held"))
    after = at(new).select(*same, "occurrence", F.col("node_id").alias("new_id")).join(_parsed(build, old), "file_path", "left_semi")
    kept = F.col("old_id").eqNullSafe(F.col("new_id"))
    return (after.join(before, [*same, "occurrence"], "left").join(holders, ["file_path", "new_id"], "left")
            .where(~kept & (F.col("old_id").isNotNull() | F.col("held").isNotNull()))
            .select("file_path", "scope", F.col("kind").alias("node_type"), "name", "old_id", "new_id", "previous_name"))
