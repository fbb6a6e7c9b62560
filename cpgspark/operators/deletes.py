"""The graph that node and edge events describe when some of them delete.

An event whose ``is_delete`` is true removes its node or edge; a later event
brings it back, with nothing left of what it was before.  A deleted node takes
with it the edges published before the deletion.  Each key keeps its last event
in arrival order and the last deletion, both maxima, so the changes of any split
of the events into batches fold into the same graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgspark.functions import jsonfields as J
from cpgspark.operators.events import typed_member, with_members
from cpgspark.operators.state import EDGE_IDENTITY, EDGE_PROPERTIES, NODE_PROPERTIES, arrival

NODE_KEY = ("node_id",)


def _changes(records: DataFrame, key: Sequence[str], properties: Sequence[str]) -> DataFrame:
    events = with_members(records, (*key, *properties, "is_delete"))
    for name in key:
        events = events.where(J.is_string(name))
    deletes = F.coalesce(F.when(J.json_type("is_delete") == "BOOLEAN", F.variant_get("m_is_delete", "$", "boolean")), F.lit(False))
    event = F.struct(arrival().alias("at"), deletes.alias("is_delete"), *[typed_member(p).alias(p) for p in properties])
    return (events.select(*[J.string_member(name).alias(name) for name in key], event.alias("last"))
            .groupBy(*key).agg(F.max("last").alias("last"), F.max(F.when(F.col("last.is_delete"), F.col("last.at"))).alias("deleted_at")))


def node_changes(node_records: DataFrame) -> DataFrame:
    """Per ``node_id``: its last event and when it was last deleted."""
    return _changes(node_records, NODE_KEY, NODE_PROPERTIES)


def edge_changes(edge_records: DataFrame) -> DataFrame:
    """Per edge: its last event and when it was last deleted."""
    return _changes(edge_records, EDGE_IDENTITY, EDGE_PROPERTIES)


def fold_changes(changes: DataFrame) -> DataFrame:
    """Combine the changes of several batches into one row per node or edge."""
    key = [c for c in changes.columns if c not in ("last", "deleted_at")]
    return changes.groupBy(*key).agg(F.max("last").alias("last"), F.max("deleted_at").alias("deleted_at"))


def nodes_left(nodes: DataFrame) -> DataFrame:
    """The nodes that folded changes leave."""
    return nodes.where(~F.col("last.is_delete")).select("node_id", *[f"last.{p}" for p in NODE_PROPERTIES])


def edges_left(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges that folded changes leave: those published since an end was last deleted.

    Nodes and edges have topics of their own, so broker times order them; events of the
    same time as the deletion count as later.
    """
    left = edges.where(~F.col("last.is_delete"))
    deleted = nodes.where(F.col("deleted_at").isNotNull())
    for end in ("source_node_id", "target_node_id"):
        gone = deleted.select(F.col("node_id").alias(end), F.col("deleted_at.ts").alias("gone_at"))
        left = left.join(gone, (left[end] == gone[end]) & (gone["gone_at"] > left["last.at.ts"]), "left_anti")
    return left.select(*EDGE_IDENTITY, *[f"last.{p}" for p in EDGE_PROPERTIES])
