"""Stable, line-independent node and edge IDs.

An ID is the first 24 hex characters of the SHA-256 of a '|'-joined key:

* node: ``file_path|scope|node_type|sibling_index``
* edge: ``edge_type|source_id|target_id|variable``, where a missing variable is
  written as the four letters ``None``.

Both are plain JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_LENGTH = 24


def short_sha256(key: Column) -> Column:
    """First :data:`ID_LENGTH` lowercase hex characters of SHA-256 of ``key``."""
    return F.substring(F.sha2(key, 256), 1, ID_LENGTH)


def node_id(file_path: Column, scope: Column, node_type: Column, sibling_index: Column) -> Column:
    """Node key; the module scope is the empty string, never null."""
    return short_sha256(F.concat_ws("|", file_path, F.coalesce(scope, F.lit("")),
                                    node_type, sibling_index.cast("string")))


def edge_id(edge_type: Column, source_id: Column, target_id: Column,
            variable: Column | None = None) -> Column:
    """Edge key; ``concat_ws`` skips nulls, so a missing variable is spelled out."""
    var = F.lit("None") if variable is None else F.coalesce(variable, F.lit("None"))
    return short_sha256(F.concat_ws("|", edge_type, source_id, target_id, var))
