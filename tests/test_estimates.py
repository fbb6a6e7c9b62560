"""Estimating queries against exact answers, within their stated error."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from cpgspark.plans import stores
from tests.helpers import rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_name_cardinality_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = dict(duckdb.connect().execute(
        f"SELECT node_type, count(DISTINCT name) FROM read_parquet('{path}/graph_nodes.parquet') "
        "WHERE node_type IS NOT NULL AND name IS NOT NULL GROUP BY node_type").fetchall())
    got = {r["node_type"]: r["distinct_names"] for r in rows_of(stores.approx_name_cardinality(spark, path))}
    assert set(got) == set(exact)
    for node_type, n in exact.items():
        assert abs(got[node_type] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_loc_percentiles_within_one_percent_rank(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    values = sorted(v for (v,) in duckdb.connect().execute(
        f"SELECT loc FROM read_parquet('{path}/file_state.parquet') WHERE loc IS NOT NULL").fetchall())
    n = len(values)
    got = rows_of(stores.loc_percentiles(spark, path))[0]
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[col]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_against_all_pairs(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    texts = {r["file_path"]: r["text"] for r in rows_of(stores.decoded_sources(spark, path))
             if r["text"] is not None}
    sets = {p: {line.strip() for line in t.splitlines() if line.strip()} for p, t in texts.items()}
    got = {(r["path_a"], r["path_b"]): r["similarity"] for r in rows_of(stores.near_duplicate_files(spark, path))}
    paths = sorted((p for p in sets if sets[p]), key=lambda p: p.encode())
    for i, a in enumerate(paths):
        for b in paths[i + 1:]:
            sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if sim >= 0.9:
                assert abs(got[(a, b)] - sim) <= 0.05
            elif sim < 0.7:
                assert (a, b) not in got
