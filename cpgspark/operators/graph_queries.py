"""Queries over the graph store: ``nodes`` (graph_nodes) and ``edges``
(graph_edges).

Counts are single aggregates combined map-side; one-hop patterns are
equi-joins on node IDs, with each side filtered and projected before the join
so Parquet pushdown and pruning apply.  Nothing is broadcast unless Spark's
size-checked planner chooses to.  Listing queries sort by their key and take
an optional limit only when one is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FUNCTION_TYPES = ("FunctionDef", "AsyncFunctionDef")


def _limit(df: DataFrame, n: int | None) -> DataFrame:
    return df.limit(n) if n is not None else df


def tagged_counts(**frames: DataFrame) -> DataFrame:
    """One row with the row count of each frame, from a single aggregate
    over the tagged union (no join of single-row results)."""
    union = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias("_t"))
        union = tagged if union is None else union.unionByName(tagged)
    return union.agg(*[F.count_if(F.col("_t") == n).alias(n) for n in frames])


def graph_totals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return tagged_counts(total_nodes=nodes, total_edges=edges)


def edge_type_counts(edges: DataFrame) -> DataFrame:
    return (edges.groupBy("edge_type").agg(F.count("*").alias("edges"))
            .orderBy(F.desc("edges"), "edge_type"))


def node_labels(nodes: DataFrame) -> DataFrame:
    return (nodes.select(F.explode("labels").alias("label")).where(F.col("label").isNotNull())
            .distinct().orderBy("label"))


def node_type_profile(nodes: DataFrame) -> DataFrame:
    return (nodes.groupBy(F.coalesce("node_type", F.lit("Unknown")).alias("node_type"))
            .agg(F.count("*").alias("total_nodes"), F.count("name").alias("named_nodes"))
            .orderBy(F.desc("total_nodes"), "node_type"))


def named_nodes(nodes: DataFrame, n: int | None = None) -> DataFrame:
    return _limit(nodes.where(F.col("name").isNotNull())
                  .select("node_id", F.array_sort("labels").alias("labels"), "name",
                          "file_path", "line_start", "line_end")
                  .orderBy("node_id"), n)


def find_nodes(nodes: DataFrame, name: str | None = None, node_type: str | None = None,
               file_path: str | None = None) -> DataFrame:
    """Exact lookups; each given parameter becomes a pushed-down equality."""
    out = nodes
    for col, value in (("name", name), ("node_type", node_type), ("file_path", file_path)):
        if value is not None:
            out = out.where(F.col(col) == value)
    return out.select("node_id", "node_type", "name", "file_path", "line_start", "line_end",
                      "repo_commit")


def _ends(nodes: DataFrame, prefix: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return nodes.select(F.col("node_id").alias(f"{prefix}_node_id"),
                        F.col("node_type").alias(f"{prefix}_type"),
                        F.col("name").alias(f"{prefix}_name"),
                        *[F.col(c).alias(f"{prefix}_{c}") for c in extra])


def _hop(edges: DataFrame, nodes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Edges with both end nodes (inner joins on node ID)."""
    return (edges.join(_ends(nodes, "source", extra), "source_node_id")
            .join(_ends(nodes, "target", extra), "target_node_id"))


TRIPLET_COLUMNS = ("edge_id", "edge_type", "source_node_id", "source_type", "source_name",
                   "target_node_id", "target_type", "target_name", "file_path")


def triplets(nodes: DataFrame, edges: DataFrame, n: int | None = None) -> DataFrame:
    return _limit(_hop(edges, nodes).select(*TRIPLET_COLUMNS).orderBy("edge_id"), n)


def named_triplets(nodes: DataFrame, edges: DataFrame, n: int | None = None) -> DataFrame:
    named = nodes.where(F.col("name").isNotNull())
    return _limit(_hop(edges, named).select(*TRIPLET_COLUMNS).orderBy("edge_id"), n)


def class_methods(nodes: DataFrame, edges: DataFrame, n: int | None = None) -> DataFrame:
    classes = nodes.where(F.col("node_type") == "ClassDef").select(
        F.col("node_id").alias("class_id"), F.col("name").alias("class_name"), "file_path")
    methods = nodes.where(F.col("node_type") == "FunctionDef").select(
        F.col("node_id").alias("method_id"), F.col("name").alias("method_name"))
    ast = edges.where(F.col("edge_type") == "AST").select(
        F.col("source_node_id").alias("class_id"), F.col("target_node_id").alias("method_id"))
    return _limit(ast.join(classes, "class_id").join(methods, "method_id")
                  .select("class_id", "class_name", "method_id", "method_name", "file_path")
                  .orderBy("class_id", "method_id"), n)


def dfg_paths(nodes: DataFrame, edges: DataFrame, n: int | None = None) -> DataFrame:
    dfg = edges.where(F.col("edge_type") == "DFG")
    return _limit(_hop(dfg, nodes, ("line_start",)).select(
        "edge_id", "source_node_id", "source_type", F.col("source_line_start").alias("source_line"),
        "dfg_variable", "target_node_id", "target_type",
        F.col("target_line_start").alias("target_line"), "file_path").orderBy("edge_id"), n)


def call_paths(nodes: DataFrame, edges: DataFrame, n: int | None = None) -> DataFrame:
    calls = edges.where(F.col("edge_type") == "CALL")
    return _limit(_hop(calls, nodes, ("line_start",)).select(
        "edge_id", F.col("source_node_id").alias("call_id"),
        F.col("source_line_start").alias("call_line"),
        F.col("target_node_id").alias("function_id"), F.col("target_name").alias("function_name"),
        "file_path").orderBy("edge_id"), n)


def duplicate_node_ids(nodes: DataFrame) -> DataFrame:
    return (nodes.groupBy("node_id").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def _has_path(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def ingested_files(nodes: DataFrame) -> DataFrame:
    return (nodes.where(_has_path(F.col("file_path"))).select("file_path").distinct()
            .orderBy("file_path"))


def node_rich_files(nodes: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """Files with the most stored nodes, with their edges of each type."""
    per_file = (nodes.where(_has_path(F.col("file_path"))).groupBy("file_path")
                .agg(F.count("*").alias("nodes")))
    top = per_file.orderBy(F.desc("nodes"), "file_path").limit(k)
    known = ("AST", "CFG", "DFG", "CALL")
    edge_counts = (edges.where(_has_path(F.col("file_path"))).groupBy("file_path").agg(
        *[F.count_if(F.col("edge_type") == t).alias(f"{t.lower()}_edges") for t in known],
        F.count_if(~F.col("edge_type").isin(*known)).alias("other_edges")))
    cols = [f"{t.lower()}_edges" for t in known] + ["other_edges"]
    return (top.join(edge_counts, "file_path", "left")
            .select("file_path", "nodes", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols])
            .orderBy(F.desc("nodes"), "file_path"))


def caller_callee(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Two hops: containing node -AST-> call site -CALL-> resolved function."""
    ast = edges.where(F.col("edge_type") == "AST").select(
        F.col("source_node_id").alias("caller_id"), F.col("target_node_id").alias("call_id"))
    calls = edges.where(F.col("edge_type") == "CALL").select(
        F.col("source_node_id").alias("call_id"), F.col("target_node_id").alias("callee_id"),
        "file_path")
    callers = nodes.select(F.col("node_id").alias("caller_id"),
                           F.col("node_type").alias("caller_type"),
                           F.col("name").alias("caller_name"))
    callees = nodes.select(F.col("node_id").alias("callee_id"), F.col("name").alias("callee_name"))
    return (ast.join(calls, "call_id").join(callers, "caller_id", "left")
            .join(callees, "callee_id", "left")
            .select("caller_id", "caller_type", "caller_name", "call_id", "callee_id",
                    "callee_name", "file_path"))


def dangling_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge endpoints that are placeholders or absent, one row per side."""
    sides = edges.select("edge_id", "edge_type", "file_path", F.explode(F.array(
        F.struct(F.lit("source").alias("side"), F.col("source_node_id").alias("endpoint_id")),
        F.struct(F.lit("target").alias("side"), F.col("target_node_id").alias("endpoint_id")),
    )).alias("e")).select("edge_id", "edge_type", "file_path", "e.side", "e.endpoint_id")
    known = nodes.select(F.col("node_id").alias("endpoint_id"), "node_type",
                         F.lit(True).alias("_stored"))
    return (sides.join(known, "endpoint_id", "left")
            .select("edge_id", "edge_type", "side", "endpoint_id",
                    F.when(F.col("_stored").isNull(), "missing")
                     .when(F.col("node_type").isNull(), "placeholder").alias("problem"),
                    "file_path")
            .where(F.col("problem").isNotNull()))


def class_sizes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    classes = nodes.where(F.col("node_type") == "ClassDef").select(
        F.col("node_id").alias("class_id"), F.col("name").alias("class_name"), "file_path")
    funcs = nodes.where(F.col("node_type").isin(*FUNCTION_TYPES)).select(
        F.col("node_id").alias("method_id"), F.col("node_type").alias("method_type"))
    owned = (edges.where(F.col("edge_type") == "AST")
             .select(F.col("source_node_id").alias("class_id"),
                     F.col("target_node_id").alias("method_id"))
             .join(funcs, "method_id").distinct()
             .groupBy("class_id").agg(
                 F.count("*").alias("methods"),
                 F.count_if(F.col("method_type") == "AsyncFunctionDef").alias("async_methods")))
    return (classes.join(owned, "class_id", "left")
            .select("class_id", "class_name", "file_path",
                    F.coalesce("methods", F.lit(0)).alias("methods"),
                    F.coalesce("async_methods", F.lit(0)).alias("async_methods")))


def call_fan_in(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    sites = (edges.where(F.col("edge_type") == "CALL")
             .groupBy(F.col("target_node_id").alias("function_id"))
             .agg(F.count_distinct("source_node_id").alias("call_sites")))
    info = nodes.select(F.col("node_id").alias("function_id"),
                        F.col("name").alias("function_name"), "node_type", "file_path")
    return (sites.join(info, "function_id", "left")
            .select("function_id", "function_name", "node_type", "file_path", "call_sites")
            .orderBy(F.desc("call_sites"), "function_id"))


def commit_coverage(nodes: DataFrame, edges: DataFrame, file_state: DataFrame) -> DataFrame:
    """Rows of each store per commit, from one aggregate over a tagged union."""
    tagged = (nodes.select("repo_commit", "file_path", F.lit("n").alias("_t"))
              .unionByName(edges.select("repo_commit", F.lit(None).cast("string").alias("file_path"),
                                        F.lit("e").alias("_t")))
              .unionByName(file_state.select("repo_commit",
                                             F.lit(None).cast("string").alias("file_path"),
                                             F.lit("m").alias("_t"))))
    return tagged.groupBy("repo_commit").agg(
        F.count_if(F.col("_t") == "n").alias("nodes"),
        F.count_distinct(F.when(F.col("_t") == "n", F.col("file_path"))).alias("node_files"),
        F.count_if(F.col("_t") == "e").alias("edges"),
        F.count_if(F.col("_t") == "m").alias("metadata_files"))


def store_reconciliation(nodes: DataFrame, file_state: DataFrame) -> DataFrame:
    graph = (nodes.where(_has_path(F.col("file_path"))).groupBy("file_path")
             .agg(F.count("*").alias("stored_nodes")))
    meta = file_state.select("file_path", "num_nodes", F.lit(True).alias("_meta"))
    joined = graph.join(meta, "file_path", "full_outer")
    status = (F.when(F.col("_meta").isNull(), "graph_only")
              .when(F.col("stored_nodes").isNull(), "metadata_only")
              .when(F.col("num_nodes").isNull()
                    | (F.col("num_nodes").cast("bigint") != F.col("stored_nodes")), "count_mismatch"))
    return (joined.select("file_path", status.alias("status"), "stored_nodes", "num_nodes")
            .where(F.col("status").isNotNull()))


def collect_stale(nodes: DataFrame, edges: DataFrame, file_state: DataFrame) -> DataFrame:
    """Nodes from a commit other than their file's current one, and every
    edge touching them."""
    current = file_state.select("file_path", F.col("repo_commit").alias("_current"))
    stale = (nodes.join(current, "file_path")
             .where(~F.coalesce(F.col("repo_commit") == F.col("_current"), F.lit(False)))
             .select(F.lit("node").alias("kind"), F.col("node_id").alias("id"), "file_path",
                     "repo_commit"))
    ends = (edges.select("edge_id", "file_path", "repo_commit",
                         F.explode(F.array("source_node_id", "target_node_id")).alias("id")))
    touched = (ends.join(stale.select("id"), "id", "left_semi")
               .select(F.lit("edge").alias("kind"), F.col("edge_id").alias("id"), "file_path",
                       "repo_commit")
               .dropDuplicates(["id"]))
    return stale.unionByName(touched)


# Expected-result SQL (DuckDB, tables as views under their own names) stating what
# the queries above return with default parameters; tests compare them.
GRAPH_TOTALS_SQL = """
SELECT (SELECT count(*) FROM graph_nodes) AS total_nodes,
       (SELECT count(*) FROM graph_edges) AS total_edges
"""
EDGE_TYPE_COUNTS_SQL = """
SELECT edge_type, count(*) AS edges FROM graph_edges
GROUP BY edge_type ORDER BY edges DESC, edge_type
"""
NODE_LABELS_SQL = """
SELECT DISTINCT label FROM (SELECT unnest(labels) AS label FROM graph_nodes)
WHERE label IS NOT NULL ORDER BY label
"""
NODE_TYPE_PROFILE_SQL = """
SELECT coalesce(node_type, 'Unknown') AS node_type, count(*) AS total_nodes, count(name) AS named_nodes
FROM graph_nodes GROUP BY 1 ORDER BY total_nodes DESC, node_type
"""
NAMED_NODES_SQL = """
SELECT node_id, list_sort(labels) AS labels, name, file_path, line_start, line_end
FROM graph_nodes WHERE name IS NOT NULL ORDER BY node_id
"""
FIND_NODES_SQL = """
SELECT node_id, node_type, name, file_path, line_start, line_end, repo_commit FROM graph_nodes
"""
TRIPLETS_SQL = """
SELECT e.edge_id, e.edge_type, e.source_node_id, s.node_type AS source_type, s.name AS source_name,
       e.target_node_id, t.node_type AS target_type, t.name AS target_name, e.file_path
FROM graph_edges e
JOIN graph_nodes s ON s.node_id = e.source_node_id
JOIN graph_nodes t ON t.node_id = e.target_node_id
ORDER BY e.edge_id
"""
NAMED_TRIPLETS_SQL = """
SELECT e.edge_id, e.edge_type, e.source_node_id, s.node_type AS source_type, s.name AS source_name,
       e.target_node_id, t.node_type AS target_type, t.name AS target_name, e.file_path
FROM graph_edges e
JOIN graph_nodes s ON s.node_id = e.source_node_id
JOIN graph_nodes t ON t.node_id = e.target_node_id
WHERE s.name IS NOT NULL AND t.name IS NOT NULL
ORDER BY e.edge_id
"""
CLASS_METHODS_SQL = """
SELECT c.node_id AS class_id, c.name AS class_name, m.node_id AS method_id, m.name AS method_name,
       c.file_path
FROM graph_edges e
JOIN graph_nodes c ON c.node_id = e.source_node_id AND c.node_type = 'ClassDef'
JOIN graph_nodes m ON m.node_id = e.target_node_id AND m.node_type = 'FunctionDef'
WHERE e.edge_type = 'AST'
ORDER BY class_id, method_id
"""
DFG_PATHS_SQL = """
SELECT e.edge_id, e.source_node_id, s.node_type AS source_type, s.line_start AS source_line,
       e.dfg_variable, e.target_node_id, t.node_type AS target_type, t.line_start AS target_line,
       e.file_path
FROM graph_edges e
JOIN graph_nodes s ON s.node_id = e.source_node_id
JOIN graph_nodes t ON t.node_id = e.target_node_id
WHERE e.edge_type = 'DFG'
ORDER BY e.edge_id
"""
CALL_PATHS_SQL = """
SELECT e.edge_id, e.source_node_id AS call_id, s.line_start AS call_line,
       e.target_node_id AS function_id, t.name AS function_name, e.file_path
FROM graph_edges e
JOIN graph_nodes s ON s.node_id = e.source_node_id
JOIN graph_nodes t ON t.node_id = e.target_node_id
WHERE e.edge_type = 'CALL'
ORDER BY e.edge_id
"""
DUPLICATE_NODE_IDS_SQL = """
SELECT node_id, count(*) AS copies FROM graph_nodes GROUP BY node_id HAVING count(*) > 1
"""
INGESTED_FILES_SQL = """
SELECT DISTINCT file_path FROM graph_nodes
WHERE file_path IS NOT NULL AND file_path <> '' ORDER BY file_path
"""
NODE_RICH_FILES_SQL = """
WITH files AS (
  SELECT file_path, count(*) AS nodes FROM graph_nodes
  WHERE file_path IS NOT NULL AND file_path <> '' GROUP BY file_path
  ORDER BY nodes DESC, file_path LIMIT 10)
SELECT f.file_path, f.nodes,
       count(e.edge_id) FILTER (WHERE e.edge_type = 'AST') AS ast_edges,
       count(e.edge_id) FILTER (WHERE e.edge_type = 'CFG') AS cfg_edges,
       count(e.edge_id) FILTER (WHERE e.edge_type = 'DFG') AS dfg_edges,
       count(e.edge_id) FILTER (WHERE e.edge_type = 'CALL') AS call_edges,
       count(e.edge_id) FILTER (WHERE e.edge_type NOT IN ('AST', 'CFG', 'DFG', 'CALL')) AS other_edges
FROM files f LEFT JOIN graph_edges e ON e.file_path = f.file_path
GROUP BY f.file_path, f.nodes ORDER BY f.nodes DESC, f.file_path
"""
CALLER_CALLEE_SQL = """
SELECT a.source_node_id AS caller_id, n.node_type AS caller_type, n.name AS caller_name,
       c.source_node_id AS call_id, c.target_node_id AS callee_id, t.name AS callee_name, c.file_path
FROM graph_edges a
JOIN graph_edges c ON a.target_node_id = c.source_node_id AND c.edge_type = 'CALL'
LEFT JOIN graph_nodes n ON n.node_id = a.source_node_id
LEFT JOIN graph_nodes t ON t.node_id = c.target_node_id
WHERE a.edge_type = 'AST'
"""
DANGLING_EDGES_SQL = """
WITH sides AS (
  SELECT edge_id, edge_type, 'source' AS side, source_node_id AS endpoint_id, file_path FROM graph_edges
  UNION ALL
  SELECT edge_id, edge_type, 'target', target_node_id, file_path FROM graph_edges)
SELECT s.edge_id, s.edge_type, s.side, s.endpoint_id,
       CASE WHEN n.node_id IS NULL THEN 'missing' ELSE 'placeholder' END AS problem, s.file_path
FROM sides s LEFT JOIN graph_nodes n ON n.node_id = s.endpoint_id
WHERE n.node_id IS NULL OR n.node_type IS NULL
"""
CLASS_SIZES_SQL = """
WITH owned AS (
  SELECT DISTINCT e.source_node_id AS class_id, m.node_id, m.node_type
  FROM graph_edges e JOIN graph_nodes m ON m.node_id = e.target_node_id
  WHERE e.edge_type = 'AST' AND m.node_type IN ('FunctionDef', 'AsyncFunctionDef'))
SELECT c.node_id AS class_id, c.name AS class_name, c.file_path,
       count(o.node_id) AS methods,
       count(o.node_id) FILTER (WHERE o.node_type = 'AsyncFunctionDef') AS async_methods
FROM graph_nodes c LEFT JOIN owned o ON o.class_id = c.node_id
WHERE c.node_type = 'ClassDef'
GROUP BY c.node_id, c.name, c.file_path
"""
CALL_FAN_IN_SQL = """
SELECT e.target_node_id AS function_id, n.name AS function_name, n.node_type, n.file_path,
       count(DISTINCT e.source_node_id) AS call_sites
FROM graph_edges e LEFT JOIN graph_nodes n ON n.node_id = e.target_node_id
WHERE e.edge_type = 'CALL'
GROUP BY e.target_node_id, n.name, n.node_type, n.file_path
ORDER BY call_sites DESC, function_id
"""
COMMIT_COVERAGE_SQL = """
WITH t AS (
  SELECT repo_commit, file_path, 'n' AS k FROM graph_nodes
  UNION ALL SELECT repo_commit, NULL, 'e' FROM graph_edges
  UNION ALL SELECT repo_commit, NULL, 'm' FROM file_state)
SELECT repo_commit, count(*) FILTER (WHERE k = 'n') AS nodes,
       count(DISTINCT file_path) FILTER (WHERE k = 'n') AS node_files,
       count(*) FILTER (WHERE k = 'e') AS edges,
       count(*) FILTER (WHERE k = 'm') AS metadata_files
FROM t GROUP BY repo_commit
"""
STORE_RECONCILIATION_SQL = """
WITH g AS (
  SELECT file_path, count(*) AS stored_nodes FROM graph_nodes
  WHERE file_path IS NOT NULL AND file_path <> '' GROUP BY file_path),
j AS (
  SELECT coalesce(g.file_path, m.file_path) AS file_path, g.stored_nodes, m.num_nodes,
         m.file_path IS NOT NULL AS has_meta
  FROM g FULL OUTER JOIN file_state m ON m.file_path = g.file_path)
SELECT file_path,
       CASE WHEN NOT has_meta THEN 'graph_only' WHEN stored_nodes IS NULL THEN 'metadata_only'
            ELSE 'count_mismatch' END AS status,
       stored_nodes, num_nodes
FROM j
WHERE NOT has_meta OR stored_nodes IS NULL OR num_nodes IS NULL OR num_nodes <> stored_nodes
"""
COLLECT_STALE_SQL = """
WITH stale AS (
  SELECT n.node_id, n.file_path, n.repo_commit FROM graph_nodes n JOIN file_state f USING (file_path)
  WHERE n.repo_commit IS NULL OR f.repo_commit IS NULL OR n.repo_commit <> f.repo_commit)
SELECT 'node' AS kind, node_id AS id, file_path, repo_commit FROM stale
UNION ALL
SELECT DISTINCT 'edge', e.edge_id, e.file_path, e.repo_commit FROM graph_edges e
WHERE e.source_node_id IN (SELECT node_id FROM stale) OR e.target_node_id IN (SELECT node_id FROM stale)
"""
