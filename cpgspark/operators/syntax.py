"""Flatten parsed Python files into syntax rows (the one executor-side step).

Each file is parsed with the standard library's ``ast`` and walked once in
pre-order over child fields in grammar order.  The walk only records where
each node sits in the tree; it derives no IDs and no edges.  Ordinals, IDs,
control flow, data flow and call resolution are Spark windows and joins over
these rows (:mod:`cpgspark.operators.extract`).

Rows are emitted for the kept node kinds, for every ``Name`` (data flow needs
them), for every function parameter and for every imported name.  A file that fails to parse yields
exactly one row carrying the error instead.
"""

from __future__ import annotations

import ast
import sys
import traceback
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cpgspark.functions.text import content_hash, line_count

# Executors get this module's code inside the task closure, so they need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The eighteen syntax node classes that become graph nodes.
KEPT_KINDS = (
    "Module",
    "FunctionDef", "AsyncFunctionDef", "ClassDef",
    "If", "For", "AsyncFor", "While", "Try", "With", "AsyncWith",
    "Assign", "AugAssign", "AnnAssign", "Return",
    "Call", "Import", "ImportFrom",
)
_KEPT = frozenset(KEPT_KINDS)
# Definitions open a naming scope; functions also open a data-flow scope.
SCOPE_KINDS = frozenset({"FunctionDef", "AsyncFunctionDef", "ClassDef"})
FUNCTION_KINDS = frozenset({"FunctionDef", "AsyncFunctionDef"})
BLOCK_FIELDS = frozenset({"body", "orelse", "finalbody"})
PARAM_FIELDS = frozenset({"posonlyargs", "args", "vararg", "kwonlyargs", "kwarg"})
TRACE_LIMIT = 2000

SYNTAX_SCHEMA = T.StructType([
    T.StructField("repo_commit", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("pre", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ctx", T.StringType()),
    T.StructField("callee", T.StringType()),
    # Of a call, all names of its function (`a.b.f`); of a name imported from a module, that module.
    T.StructField("dotted", T.StringType()),
    T.StructField("bound", T.StringType()),  # what an import renames a name to
    T.StructField("parent_pre", T.IntegerType()),
    T.StructField("parent_kind", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("kept_parent_pre", T.IntegerType()),
    T.StructField("scope", T.StringType()),
    T.StructField("stmt_pre", T.IntegerType()),
    T.StructField("stmt_kind", T.StringType()),
    T.StructField("stmt_field", T.StringType()),
    T.StructField("flow_scope_pre", T.IntegerType()),
    T.StructField("function_pre", T.IntegerType()),
    T.StructField("line_start", T.IntegerType()),
    T.StructField("line_end", T.IntegerType()),
    T.StructField("col_start", T.IntegerType()),
    T.StructField("col_end", T.IntegerType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("stack_trace", T.StringType()),
    # Of the whole file, on its Module row only.
    T.StructField("file_hash", T.StringType()),
    T.StructField("loc", T.IntegerType()),
])
_COLUMNS = [f.name for f in SYNTAX_SCHEMA.fields]
_ARROW_SCHEMA = pa.schema([
    pa.field(f.name, pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.string())
    for f in SYNTAX_SCHEMA.fields
])
_BATCH_ROWS = 20000


class _Rows:
    """Column-wise row buffer that flushes bounded Arrow batches."""

    def __init__(self) -> None:
        self.cols: dict[str, list] = {c: [] for c in _COLUMNS}
        self.size = 0

    def add(self, **values) -> None:
        for c in _COLUMNS:
            self.cols[c].append(values.get(c))
        self.size += 1

    def flush(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(self.cols, schema=_ARROW_SCHEMA)
        self.cols = {c: [] for c in _COLUMNS}
        self.size = 0
        return batch


def _callee(call: ast.Call) -> str | None:
    func = call.func
    if isinstance(func, ast.Name):
        return func.id
    if isinstance(func, ast.Attribute):
        return func.attr
    return None


def _dotted(node: ast.expr) -> str | None:
    """``a.b.f`` when the expression is made of names only."""
    parts = []
    while isinstance(node, ast.Attribute):
        parts.append(node.attr)
        node = node.value
    return ".".join([node.id, *reversed(parts)]) if isinstance(node, ast.Name) else None


def flatten_source(rows: _Rows, repo_commit: str, file_path: str, text: str, **of_file) -> None:
    """Append the syntax rows of one file (or its single error row) to ``rows``.
    ``of_file``: columns for its Module row."""
    try:
        tree = ast.parse(text, filename=file_path)
    except Exception as exc:  # any parse failure becomes one error row
        rows.add(repo_commit=repo_commit, file_path=file_path,
                 error_type=type(exc).__name__, error_message=str(exc),
                 stack_trace=traceback.format_exc()[-TRACE_LIMIT:])
        return

    pre = 0
    # Work items: node, depth, parent_pre, parent_kind, field, kept_parent_pre,
    # scope, (stmt_pre, stmt_kind, stmt_field, stmt_flow), flow scope of the
    # node if it is a statement, function whose parameter list holds the node,
    # nearest function around the node.
    imported_from = None
    stack = [(tree, 0, None, None, None, None, "", None, None, None, None)]
    while stack:
        (node, depth, parent_pre, parent_kind, field, kept_parent_pre,
         scope, stmt_ctx, flow, param_of, function_pre) = stack.pop()
        kind = type(node).__name__
        my_pre = pre
        pre += 1

        if kind in _KEPT:
            is_module = kind == "Module"
            stmt_pre, stmt_kind, stmt_field, _ = (stmt_ctx if kind == "Call" else None) or (None, None, None, None)
            rows.add(
                repo_commit=repo_commit, file_path=file_path, pre=my_pre, depth=depth,
                kind=kind, name=getattr(node, "name", None) if kind in SCOPE_KINDS else None,
                callee=_callee(node) if kind == "Call" else None,
                dotted=_dotted(node.func) if kind == "Call" else None,
                parent_pre=parent_pre, parent_kind=parent_kind, field=field,
                kept_parent_pre=kept_parent_pre, scope=scope,
                stmt_pre=stmt_pre, stmt_kind=stmt_kind, stmt_field=stmt_field,
                flow_scope_pre=flow, function_pre=function_pre,
                line_start=0 if is_module else node.lineno,
                line_end=0 if is_module else (node.end_lineno if node.end_lineno is not None else node.lineno),
                col_start=None if is_module else node.col_offset,
                col_end=None if is_module else node.end_col_offset,
                **(of_file if is_module else {}),
            )
        elif kind == "Name":
            stmt_pre, stmt_kind, stmt_field, stmt_flow = stmt_ctx or (None, None, None, None)
            rows.add(
                repo_commit=repo_commit, file_path=file_path, pre=my_pre, depth=depth,
                kind=kind, name=node.id, ctx=type(node.ctx).__name__,
                parent_pre=parent_pre, parent_kind=parent_kind, field=field,
                kept_parent_pre=kept_parent_pre, scope=scope,
                stmt_pre=stmt_pre, stmt_kind=stmt_kind, stmt_field=stmt_field,
                flow_scope_pre=stmt_flow,
            )
        elif kind == "arg" and param_of is not None:
            rows.add(
                repo_commit=repo_commit, file_path=file_path, pre=my_pre, depth=depth,
                kind="param", name=node.arg, parent_pre=parent_pre,
                parent_kind=parent_kind, field=field, kept_parent_pre=kept_parent_pre,
                scope=scope, stmt_pre=param_of, stmt_kind=None,
                flow_scope_pre=param_of,
            )
        elif kind == "alias":  # comes right behind its import statement
            rows.add(repo_commit=repo_commit, file_path=file_path, pre=my_pre, kind=kind, name=node.name,
                     dotted=imported_from, bound=node.asname, stmt_pre=parent_pre, stmt_kind=parent_kind)

        if kind in ("Import", "ImportFrom"):
            imported_from = "." * node.level + (node.module or "") if kind == "ImportFrom" else None

        # State handed to the children.
        child_kept_parent = my_pre if kind in _KEPT else kept_parent_pre
        child_scope = scope
        if kind in SCOPE_KINDS:
            child_scope = f"{scope}.{node.name}" if scope else node.name
        is_stmt = isinstance(node, ast.stmt)
        child_function = my_pre if kind in FUNCTION_KINDS else function_pre

        children = []
        for fname, value in ast.iter_fields(node):
            if isinstance(value, list):
                items = [v for v in value if isinstance(v, ast.AST)]
            elif isinstance(value, ast.AST):
                items = [value]
            else:
                continue
            if not items:
                continue
            child_stmt_ctx = (my_pre, kind, fname, flow) if is_stmt else stmt_ctx
            if kind == "Module" or (kind in FUNCTION_KINDS):
                child_flow = my_pre if fname == "body" else None
            elif is_stmt and kind not in SCOPE_KINDS and fname in BLOCK_FIELDS:
                child_flow = flow
            else:
                child_flow = None
            if kind in FUNCTION_KINDS and fname == "args":
                child_param_of = my_pre
            elif kind == "arguments" and fname in PARAM_FIELDS:
                child_param_of = param_of
            else:
                child_param_of = None
            for item in items:
                children.append((item, depth + 1, my_pre, kind, fname, child_kept_parent,
                                 child_scope, child_stmt_ctx, child_flow, child_param_of, child_function))
        stack.extend(reversed(children))


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = _Rows()
    for batch in batches:
        data = batch.to_pydict()
        for commit, path, text, file_hash, loc in zip(*data.values()):
            flatten_source(rows, commit, path, text, file_hash=file_hash, loc=loc)
            if rows.size >= _BATCH_ROWS:
                yield rows.flush()
    if rows.size:
        yield rows.flush()


def syntax_rows(decoded: DataFrame) -> DataFrame:
    """Syntax rows of every decodable file.

    ``decoded`` has ``repo_commit``, ``file_path`` and non-null ``text``.  The
    result follows :data:`SYNTAX_SCHEMA`; a file that does not parse gives one
    row whose ``error_type`` is set and whose ``kind`` is null.
    """
    text = F.col("text")
    return decoded.select("repo_commit", "file_path", "text", content_hash(text).alias("file_hash"),
                          line_count(text).cast("int").alias("loc")).mapInArrow(_flatten_batches, SYNTAX_SCHEMA)
