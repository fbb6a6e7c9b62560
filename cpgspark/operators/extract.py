"""Code property graph extraction as Spark jobs over syntax rows.

Input is a table of decoded files ``(repo_commit, file_path, text,
error_type)``.  Decodable files are flattened once into syntax rows, which
are hash-partitioned by commit and path; every window and join below is keyed by
``(repo_commit, file_path, ...)`` and so runs inside that partitioning with no
further shuffle (joins may co-partition on a subset of their keys, see
:mod:`cpgspark.session`).  A file is the unit of work: its rows never need
another file's.

* nodes: kept rows, ordinal per (scope, node type) by pre-order, hashed ID;
* AST edges: each node's nearest kept ancestor, one equi-join;
* CFG edges: ``lead`` over each block, plus branch and loop entries and loop
  back edges read off the same window;
* DFG edges: an as-of join written as a window, ``last(def, ignorenulls)``
  over earlier rows of the same flow scope and variable;
* CALL edges: an equi-join of call sites to a per-file function index.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpgspark.functions.ids import edge_id, node_id
from cpgspark.operators.syntax import KEPT_KINDS, syntax_rows
from cpgspark.session import keep_partitioned

FILE_KEY = ["repo_commit", "file_path"]
EDGE_COLUMNS = ["file_path", "edge_id", "edge_type",
                "source_node_id", "target_node_id", "dfg_variable"]
NODE_COLUMNS = ["file_path", "node_id", "node_type", "name", "scope",
                "sibling_index", "line_start", "line_end", "col_start", "col_end"]
LOOP_KINDS = ("For", "AsyncFor", "While")
FUNCTION_KINDS = ("FunctionDef", "AsyncFunctionDef")
EDGE_TYPES = ("AST", "CFG", "DFG", "CALL")
TRACE_LIMIT = 2000
# Characters of source text whose syntax rows one partition holds on average.
PARTITION_CHARS = 4_000_000


def _edges(df: DataFrame, edge_type: str, src: str, dst: str, var: str | None = None,
           seq: str = "pre") -> DataFrame:
    """Edge rows; ``seq`` orders a file's edges of one type as the producer
    emits them (the pre-order position of the row that creates the edge)."""
    variable = F.col(var) if var else F.lit(None).cast("string")
    return df.select(
        "repo_commit", "file_path", F.col(seq).cast("long").alias("seq"),
        edge_id(F.lit(edge_type), F.col(src), F.col(dst), variable).alias("edge_id"),
        F.lit(edge_type).alias("edge_type"),
        F.col(src).alias("source_node_id"),
        F.col(dst).alias("target_node_id"),
        variable.alias("dfg_variable"),
    )


def latest_definition(flow_rows: DataFrame, by: str) -> DataFrame:
    """The uses that follow a definition of their variable, with ``definer``: ``by`` of the latest one."""
    earlier = (Window.partitionBy(*FILE_KEY, "flow_scope_pre", "name")
               .orderBy("stmt_pre", "is_def")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (flow_rows.withColumn("definer", F.last(F.when(F.col("is_def") == 1, F.col(by)), ignorenulls=True).over(earlier))
            .where((F.col("is_def") == 0) & F.col("definer").isNotNull()))


def file_outcomes(metadata: DataFrame, errors: DataFrame) -> DataFrame:
    """One row per file: every file of a build is in exactly one of the two tables."""
    parsed = metadata.select(*FILE_KEY, F.lit("parsed").alias("status"), "num_nodes", "num_edges", "loc")
    return parsed.unionByName(errors.select(*FILE_KEY, F.lit("error").alias("status"), "error_type"),
                              allowMissingColumns=True)


class CpgBuild:
    """All extraction outputs of one set of decoded files, planned lazily.

    ``decoded`` needs ``repo_commit``, ``file_path``, ``text`` (null when the
    file cannot be decoded) and ``error_type`` (the decoding failure).  Each
    property is a DataFrame over the same syntax rows, which are written once
    when first needed.
    """

    def __init__(self, decoded: DataFrame):
        self.decoded = decoded

    # ---------------------------------------------------------------- syntax
    @cached_property
    def syntax(self) -> DataFrame:
        """Syntax rows, hash-partitioned by file for all later per-file work.

        Nodes, each edge kind, metadata and errors all read these rows, and
        Spark does not share a Python scan between plan branches; so the rows
        are written once to the shared checkpoint folder (a reliable
        checkpoint, which survives executor loss and keeps the partitioning)
        and every branch reads them back.  Each file is parsed exactly once.
        Since all later work keeps this partitioning, the number of partitions
        grows with the text, so that a task's memory does not.
        """
        parsable = self.decoded.where(F.col("text").isNotNull())
        chars = parsable.agg(F.sum(F.length("text"))).first()[0] or 0
        at_least = int(parsable.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(at_least, math.ceil(chars / PARTITION_CHARS))
        return keep_partitioned(syntax_rows(parsable).repartition(partitions, *FILE_KEY))

    def store_edges(self) -> "CpgBuild":
        """Write the edges once, for jobs in which several outputs read them."""
        self.edges = keep_partitioned(self.edges)
        return self

    @cached_property
    def _kept(self) -> DataFrame:
        return self.syntax.where(F.col("kind").isin(*KEPT_KINDS))

    # ----------------------------------------------------------------- nodes
    @cached_property
    def node_rows(self) -> DataFrame:
        """Kept rows with ordinal and ID, plus the tree columns later steps use."""
        ordinal = Window.partitionBy("repo_commit", "file_path", "scope", "kind").orderBy("pre")
        return (self._kept
                .withColumn("sibling_index", (F.row_number().over(ordinal) - 1).cast("int"))
                .withColumn("node_id", node_id(F.col("file_path"), F.col("scope"),
                                               F.col("kind"), F.col("sibling_index"))))

    @cached_property
    def nodes(self) -> DataFrame:
        return self.node_rows.select(
            "repo_commit", "file_path", "node_id", F.col("kind").alias("node_type"), "name",
            "scope", "sibling_index", "line_start", "line_end", "col_start", "col_end",
            F.col("pre").cast("long").alias("seq"))

    # ------------------------------------------------------------- AST edges
    @cached_property
    def _linked(self) -> DataFrame:
        """Each non-module node with its nearest kept ancestor's ID."""
        parents = self.node_rows.select(
            "repo_commit", "file_path", F.col("pre").alias("kept_parent_pre"),
            F.col("node_id").alias("parent_node_id"))
        return (self.node_rows.where(F.col("kind") != "Module")
                .join(parents, FILE_KEY + ["kept_parent_pre"], "inner"))

    @cached_property
    def ast_edges(self) -> DataFrame:
        return _edges(self._linked, "AST", "parent_node_id", "node_id")

    # ------------------------------------------------------------- CFG edges
    @cached_property
    def cfg_edges(self) -> DataFrame:
        """Sequence, branch-entry and loop edges from one window over blocks.

        Block members are kept statements directly in a ``body``, ``orelse`` or
        ``finalbody`` list; ``Call`` is an expression and never a member.  A
        member's parent is kept exactly when ``parent_pre == kept_parent_pre``,
        and then ``parent_node_id`` is the parent's ID.
        """
        block = Window.partitionBy("repo_commit", "file_path", "parent_pre", "field").orderBy("pre")
        members = (self._linked
                   .where(F.col("field").isin("body", "orelse", "finalbody")
                          & (F.col("kind") != "Call"))
                   .select("repo_commit", "file_path", "pre", "node_id", "parent_node_id",
                           "parent_kind", "field",
                           (F.col("parent_pre") == F.col("kept_parent_pre")).alias("parent_kept"),
                           F.lead("node_id").over(block).alias("next_id"),
                           (F.row_number().over(block) == 1).alias("is_first")))
        is_last = F.col("next_id").isNull()
        branch_entry = (F.col("parent_kept") & (F.col("parent_kind") == "If")
                        & F.col("field").isin("body", "orelse") & F.col("is_first"))
        loop_body = (F.col("parent_kept") & F.col("parent_kind").isin(*LOOP_KINDS)
                     & (F.col("field") == "body"))

        def pair(cond, src, dst):
            return F.when(cond, F.struct(F.col(src).alias("s"), F.col(dst).alias("t")))

        pairs = F.array_compact(F.array(
            pair(~is_last, "node_id", "next_id"),
            pair(branch_entry | (loop_body & F.col("is_first")), "parent_node_id", "node_id"),
            pair(loop_body & is_last, "node_id", "parent_node_id"),
        ))
        exploded = (members.select("repo_commit", "file_path", "pre", F.explode(pairs).alias("p"))
                    .groupBy("repo_commit", "file_path", F.col("p.s").alias("src"),
                             F.col("p.t").alias("dst"))
                    .agg(F.min("pre").alias("pre")))
        return _edges(exploded, "CFG", "src", "dst")

    # ------------------------------------------------------------- DFG edges
    def flow_rows(self, expressions: bool = False) -> DataFrame:
        """Uses and definitions of variables by statements, in flow scopes.

        They come from ``Name`` rows classified by their statement kind and the
        statement field that leads to them; function parameters define at the
        function's own node.  With ``expressions``, expression statements use
        every name they load.
        """
        s = self.syntax
        plain = F.col("parent_pre") == F.col("stmt_pre")
        load = F.col("ctx") == "Load"
        store = F.col("ctx") == "Store"
        kind, fld = F.col("stmt_kind"), F.col("stmt_field")
        is_use = (((kind.isin("Assign", "AnnAssign", "AugAssign", "Return") & (fld == "value"))
                   | (kind.isin("If", "While") & (fld == "test"))
                   | (kind.isin("For", "AsyncFor") & (fld == "iter"))
                   | ((kind == "Expr") & F.lit(expressions))) & load) \
            | ((kind == "AugAssign") & (fld == "target") & plain)
        is_def = ((kind == "Assign") & (fld == "targets") & store) \
            | (kind.isin("AnnAssign", "AugAssign") & (fld == "target") & plain) \
            | (kind.isin("For", "AsyncFor") & (fld == "target") & store)
        names = s.where((F.col("kind") == "Name") & F.col("flow_scope_pre").isNotNull())
        cols = [*FILE_KEY, "flow_scope_pre", "name", "stmt_pre", "pre"]
        return (names.where(is_use).select(*cols, F.lit(0).alias("is_def"))
                .unionByName(names.where(is_def).select(*cols, F.lit(1).alias("is_def")))
                .unionByName(s.where(F.col("kind") == "param")
                             .select(*cols, F.lit(1).alias("is_def"))))

    @cached_property
    def dfg_edges(self) -> DataFrame:
        """Latest earlier definition to each use, per flow scope and variable.

        Within a statement, uses sort before definitions, so ``x = x + 1`` reads
        the older ``x``.  Repeated uses give repeated events, as the producer
        emits them.
        """
        stmt_ids = self.node_rows.select(*FILE_KEY, F.col("pre").alias("stmt_pre"),
                                         F.col("node_id").alias("stmt_id"))
        resolved = latest_definition(self.flow_rows().join(stmt_ids, FILE_KEY + ["stmt_pre"], "inner"), "stmt_id")
        return _edges(resolved, "DFG", "definer", "stmt_id", "name")

    # ------------------------------------------------------------ CALL edges
    @cached_property
    def function_index(self) -> DataFrame:
        """Per file and bare name, the definition calls resolve to: last in
        breadth-first order, i.e. greatest depth, then latest in pre-order."""
        return (self.node_rows.where(F.col("kind").isin(*FUNCTION_KINDS))
                .groupBy(*FILE_KEY, "name")
                .agg(F.max_by("node_id", F.struct("depth", "pre")).alias("node_id")))

    @cached_property
    def call_edges(self) -> DataFrame:
        calls = (self.node_rows.where((F.col("kind") == "Call") & F.col("callee").isNotNull())
                 .select(*FILE_KEY, "pre", F.col("callee").alias("name"),
                         F.col("node_id").alias("call_id")))
        targets = self.function_index.withColumnRenamed("node_id", "target_id")
        return _edges(calls.join(targets, FILE_KEY + ["name"], "inner"), "CALL", "call_id", "target_id")

    # ------------------------------------------------------ all edges, files
    @cached_property
    def edges(self) -> DataFrame:
        """Edge events of all four kinds, DFG repeats kept."""
        return (self.ast_edges.unionByName(self.cfg_edges)
                .unionByName(self.dfg_edges).unionByName(self.call_edges))

    @cached_property
    def parse_errors(self) -> DataFrame:
        """One row per file that cannot be decoded or parsed."""
        undecodable = self.decoded.where(F.col("text").isNull()).select(
            *FILE_KEY, "error_type",
            F.when(F.col("error_type") == "UnicodeDecodeError",
                   F.lit("'utf-8' codec can't decode the file content"))
             .otherwise(F.lit("file content could not be read")).alias("error_message"),
            F.lit(None).cast("string").alias("stack_trace"))
        unparsable = self.syntax.where(F.col("error_type").isNotNull()).select(
            *FILE_KEY, "error_type", "error_message",
            F.substring(F.col("stack_trace"), -TRACE_LIMIT, TRACE_LIMIT).alias("stack_trace"))
        return undecodable.unionByName(unparsable)

    @cached_property
    def _file_counts(self) -> DataFrame:
        node_counts = self.nodes.groupBy(*FILE_KEY).agg(F.count("*").alias("num_nodes"))
        edge_counts = self.edges.groupBy(*FILE_KEY).agg(F.count("*").alias("num_edges"))
        return (node_counts.join(edge_counts, FILE_KEY, "left")
                .select(*FILE_KEY, F.col("num_nodes").cast("int").alias("num_nodes"),
                        F.coalesce("num_edges", F.lit(0)).cast("int").alias("num_edges")))

    @cached_property
    def file_metadata(self) -> DataFrame:
        """Hash, line count, node and edge-event counts per parsed file."""
        modules = self.syntax.where(F.col("kind") == "Module").select(*FILE_KEY, "file_hash", "loc")
        return modules.join(self._file_counts, FILE_KEY).select(
            *FILE_KEY, "file_hash", F.lit("python").alias("language"), "loc", "num_nodes", "num_edges")

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per input file: parsed with its counts, or its error."""
        return file_outcomes(self.file_metadata, self.parse_errors)

    @cached_property
    def run_summary(self) -> DataFrame:
        """Files parsed and failed, nodes, and edge events in total and per type.

        One global aggregate over per-file outcomes and edge events together;
        every count is combined map-side before the single final row.
        """
        rows = (self.outcomes.select("status", "num_nodes",
                                     F.lit(None).cast("string").alias("edge_type"))
                .unionByName(self.edges.select(F.lit(None).cast("string").alias("status"),
                                               F.lit(None).cast("int").alias("num_nodes"),
                                               "edge_type")))
        counts = rows.agg(
            F.count_if(F.col("status") == "parsed").alias("files_parsed"),
            F.count_if(F.col("status") == "error").alias("files_failed"),
            F.coalesce(F.sum("num_nodes"), F.lit(0)).cast("bigint").alias("nodes"),
            F.count("edge_type").alias("edges"),
            *[F.count_if(F.col("edge_type") == t).alias(f"{t.lower()}_edges") for t in EDGE_TYPES])
        return counts
