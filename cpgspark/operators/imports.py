"""Resolve imports to files, and calls to the functions that they import.

A module's place is its path without an ending: below a source root for absolute
names, below the repository for relative ones.  Each distinct place is looked up
once, however many files import it.  Names that a module passes on from another one
are followed by a search from module to module, for all calls together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpgspark.functions.ids import edge_id
from cpgspark.operators.extract import FUNCTION_KINDS, CpgBuild
from cpgspark.operators.graph_algos import shortest_hops

SOURCE_ROOTS = ("", "src")


def module_place(module: Column, importer: Column) -> Column:
    """Where a module lies: ``relative`` or below a source root, ``path``, and whether it is a
    ``folder`` itself, as in ``from . import b``.  Null for names that lead out of the repository."""
    dots = F.length(F.regexp_extract(module, r"^\.*", 0))
    rest = F.translate(F.regexp_replace(module, r"^\.+", ""), ".", "/")
    folders = F.split(importer, "/")
    depth = F.size(folders) - dots  # the file's own folder for one dot
    start = F.slice(folders, F.lit(1), F.greatest(depth, F.lit(0)))
    path = F.array_join(F.filter(F.concat(F.when(dots > 0, start).otherwise(F.array().cast("array<string>")), F.array(rest)),
                                 lambda part: part != ""), "/")
    return F.when((dots == 0) | (depth >= 0), F.struct((dots > 0).alias("relative"), path.alias("path"), (rest == "").alias("folder")))


def module_files(places: DataFrame, files: DataFrame, roots: Sequence[str] = SOURCE_ROOTS) -> DataFrame:
    """The file of each ``place`` that has one, as ``place`` and ``target_path``: a package's
    ``__init__.py`` before a module's own file, and earlier roots first."""
    path = F.col("place.path")

    def below(root: str) -> list[Column]:
        start = F.lit(f"{root}/" if root else "")
        inside = F.when(path == "", "").otherwise(F.concat(path, F.lit("/")))
        return [F.concat(start, inside, F.lit("__init__.py")), F.when(~F.col("place.folder"), F.concat(start, path, F.lit(".py")))]
    rooted = F.array(*[option for root in roots for option in below(root)])
    options = F.when(F.col("place.relative"), F.array(*below(""))).otherwise(rooted)
    return (places.select("place").where(F.col("place").isNotNull()).distinct()
            .select("place", F.posexplode(options).alias("rank", "file_path"))
            .join(files.select("file_path").distinct(), "file_path")
            .groupBy("place").agg(F.min_by("file_path", "rank").alias("target_path")))


def imported_names(build: CpgBuild) -> DataFrame:
    """One row per name in an import statement: ``module`` that it comes from (null for plain
    imports), ``name``, and what it is ``bound`` to in the file."""
    return build.syntax.where(F.col("kind") == "alias").select(
        "file_path", "stmt_pre", F.col("dotted").alias("module"), "name", F.coalesce("bound", "name").alias("bound"))


def _submodule() -> Column:
    """The module that an imported name stands for if it is one."""
    inner = F.concat(F.col("module"), F.when(F.col("module").endswith("."), "").otherwise("."), F.col("name"))
    return F.when(F.col("module").isNull(), F.col("name")).when(F.col("name") != "*", inner)


def _with_file(rows: DataFrame, module: str, place: str, files: DataFrame, roots: Sequence[str]) -> DataFrame:
    """``rows`` with the file of ``module`` (null without one) as ``place``."""
    placed = rows.withColumn("place", module_place(F.col(module), F.col("file_path")))
    return placed.join(module_files(placed, files, roots), "place", "left").drop("place").withColumnRenamed("target_path", place)


def import_graph(build: CpgBuild, files: DataFrame, roots: Sequence[str] = SOURCE_ROOTS) -> DataFrame:
    """Every module that a file's import statements name, with its file among ``files``."""
    names = _with_file(imported_names(build).withColumn("inner", _submodule()), "inner", "inner_path", files, roots)
    is_inner = F.col("module").isNull() | F.col("inner_path").isNotNull()
    named = names.select("file_path", "stmt_pre", F.when(is_inner, F.col("inner")).otherwise(F.col("module")).alias("module"))
    counted = named.groupBy("file_path", "module").agg(F.count_distinct("stmt_pre").alias("statements"))
    return _with_file(counted, "module", "target_path", files, roots).select("file_path", "module", "target_path", "statements")


def cross_file_calls(build: CpgBuild, files: DataFrame, in_graph: Column, roots: Sequence[str] = SOURCE_ROOTS) -> DataFrame:
    """Calls of functions that the caller's file imports, directly or through other modules.

    ``build`` covers all ``files``, as package files pass names on; only calls and functions
    of files for which ``in_graph`` holds count.
    """
    names = imported_names(build).where(F.col("name") != "*")
    functions = _with_file(names.where(F.col("module").isNotNull()), "module", "at", files, roots).where(F.col("at").isNotNull())
    modules = _with_file(names.withColumn("inner", _submodule()), "inner", "at", files, roots).where(F.col("at").isNotNull())

    # What a call's names can mean in its file: an imported function, or a function of an imported module.
    calls = (build.node_rows.where((F.col("kind") == "Call") & F.col("dotted").isNotNull() & in_graph)
             .select("file_path", "node_id", "callee", F.when(F.contains("dotted", F.lit(".")), F.regexp_replace("dotted", r"\.[^.]*$", ""))
                     .alias("prefix")))
    place = lambda path, name: F.struct(F.col(path).alias("path"), F.col(name).alias("name"))
    plain = calls.where(F.col("prefix").isNull()).join(functions.withColumnRenamed("bound", "callee"), ["file_path", "callee"])
    dotted = calls.join(modules.select("file_path", "at", F.col("bound").alias("prefix")), ["file_path", "prefix"])
    wanted = (plain.select("file_path", "node_id", place("at", "name").alias("node"))
              .unionByName(dotted.select("file_path", "node_id", place("at", "callee").alias("node"))).distinct())

    defined = (build.node_rows.where(F.col("kind").isin(*FUNCTION_KINDS) & (F.col("parent_kind") == "Module"))
               .groupBy("file_path", "name").agg(F.max_by("node_id", "pre").alias("function_id"))
               .select(place("file_path", "name").alias("node"), "function_id"))
    passed_on = (functions.select(place("file_path", "bound").alias("src"), place("at", "name").alias("dst"))
                 .join(defined.select(F.col("node").alias("src")), "src", "left_anti"))
    start = wanted.select(F.col("node").alias("start"), "node", F.lit(None).cast("string").alias("first")).distinct()
    found = (shortest_hops(start, passed_on).join(defined, "node")
             .select(F.col("start").alias("node"), F.col("node.path").alias("target_path"), "function_id"))
    links = wanted.join(found, "node").where(F.col("file_path") != F.col("target_path"))
    in_target = links.select(F.col("target_path").alias("file_path"), "function_id").distinct().where(in_graph)
    return (links.join(in_target.select("function_id"), "function_id", "left_semi")
            .select("file_path", edge_id(F.lit("CALL"), F.col("node_id"), F.col("function_id")).alias("edge_id"),
                    F.col("node_id").alias("source_node_id"), "target_path", F.col("function_id").alias("target_node_id")).distinct())
