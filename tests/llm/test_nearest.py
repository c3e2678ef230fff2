"""Test the Voronoi-partitioned top-k join against brute-force search."""

import math

import numpy as np
import pytest

from riskframe.llm import nearest
from riskframe.llm.nearest import quantize, top_k_join
from tests.llm.corpus import table

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        dot_products = {
            vec_id: sum(x * y for x, y in zip(query, vector))
            for vec_id, vector in candidates
            if vec_id != query_id
        }
        scores = [
            (-min(max(product, -(2**63)), 2**63 - 1), vec_id)
            for vec_id, product in dot_products.items()
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_clustered_vectors_match_brute_force_with_limited_replication(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    centroids = 1000 * np.eye(8, dtype=int)[rng.integers(0, 8, 1200)]
    rows = list(
        enumerate((centroids + rng.integers(-25, 25, centroids.shape)).tolist())
    )
    original_route, routes = nearest._route, []

    def route_spy(*args):
        routed_df = original_route(*args)
        routes.extend(row.groups for row in routed_df.collect())
        return routed_df

    monkeypatch.setattr(nearest, "_route", route_spy)
    vectors_df = table(spark, rows, SCHEMA)
    assert sorted(top_k_join(vectors_df, vectors_df, k=3).collect()) == brute_force(
        rows, rows, 3
    )
    n_groups = len(set().union(*routes))
    assert n_groups >= 4 and sum(map(len, routes)) < 0.4 * n_groups * len(rows)


def test_handles_ties_skew_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.integers(-2, 3, (150, 4)).tolist(),
        *[[2, 2, 2, 2]] * 100,
        [0, 0, 0, 0],
        [],
        [5],
        [1, 0, 0, 0, 9],
    ]
    rows = list(enumerate([*vectors, [2**53 + 1, 1, 0, 0], [2**62, 2, 0, 0]]))
    ignored_rows = [(900, None), (901, [1, None, 1, 1]), (None, [9, 9, 9, 9]), rows[3]]
    queries = [*rows[:-6:7], *rows[-6:], (1000, [1, 1, 1, 1, 1, 1, 1])]
    actual_df = top_k_join(
        table(spark, queries + ignored_rows[:3], SCHEMA),
        table(spark, rows + ignored_rows, SCHEMA),
        10,
        5,
        200,
    )
    assert sorted(actual_df.collect()) == brute_force(queries, rows, 10)


@pytest.mark.parametrize("n_queries, n_rows", [(2, 3), (2, 0), (0, 3)])
def test_handles_fewer_than_k_rows(spark, n_queries, n_rows):
    rows = [(0, [1, 2]), (1, [-1, -2]), (2, [3, 0])]
    actual_df = top_k_join(
        table(spark, rows[:n_queries], SCHEMA), table(spark, rows[:n_rows], SCHEMA)
    )
    assert sorted(actual_df.collect()) == brute_force(
        rows[:n_queries], rows[:n_rows], 10
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    embeddings_df = table(
        spark,
        [([0.5, -0.0001, math.nan, -math.inf, None],), (None,)],
        "embedding array<float>",
    )
    assert sorted(embeddings_df.select(quantize("embedding", 1024)).collect(), key=str)[
        -1
    ][0] == [512, -1, None, None, None]
