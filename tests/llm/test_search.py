"""Test pivot-based nearest neighbor search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np

from logtally.llm.search import PivotTable, nearest_by_inner_product
from tests.llm.support import table
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<double>"


def reference_top_k(vectors: dict[int, list], query_id: int, k: int) -> list[tuple]:
    def compute_score(vector: list) -> int:
        inner_product = sum(int(a) * int(b) for a, b in zip(vector, vectors[query_id]))
        return min(max(inner_product, -(2**63)), 2**63 - 1)

    top_k = sorted(
        (-compute_score(vector), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )[:k]
    return [
        (query_id, rank, vec_id, -negated_score)
        for rank, (negated_score, vec_id) in enumerate(top_k, 1)
    ]


def test_ties_and_duplicates_across_multiple_blocks(spark):
    random_vectors = np.random.default_rng(5).integers(-3, 4, (200, 4)).tolist()
    vectors = dict(enumerate(random_vectors + [[3, 3, 0, -1]] * 100, -20))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    neighbors_df = nearest_by_inner_product(
        vectors_df, vectors_df, 5, pivots=6, block_rows=70
    )
    assert_same_rows(
        neighbors_df,
        [row for query_id in vectors for row in reference_top_k(vectors, query_id, 5)],
    )


def test_edge_case_vectors(spark):
    vectors = {1: [1, 2], 2: [0, 0], 3: [], 4: [5]}
    vectors |= {5: [2**31 + 1, 1], 6: [-1e200, 1e30], 7: [2**30]}
    invalid_rows = [
        (8, None),
        (9, [1, None]),
        (10, [math.nan, 1]),
        (11, [-math.inf]),
        (None, [9, 9]),
    ]
    vectors_df = table(
        spark,
        [*vectors.items(), *invalid_rows, (1, [1, 2]), (1, [0, 9])],
        VECTORS_SCHEMA,
    )
    for k in (2, 10):
        expected = [
            row for query_id in vectors for row in reference_top_k(vectors, query_id, k)
        ]
        assert_same_rows(nearest_by_inner_product(vectors_df, vectors_df, k), expected)


def test_empty_and_single_row_tables_have_no_neighbors(spark):
    for vectors_df in (
        table(spark, [], VECTORS_SCHEMA),
        table(spark, [(0, [1])], VECTORS_SCHEMA),
    ):
        assert nearest_by_inner_product(vectors_df, vectors_df, 5).isEmpty()


def test_pivots_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(6)
    centroids = rng.normal(0, 100, (20, 32))
    vectors = np.floor(
        centroids[rng.integers(20, size=2000)] + rng.normal(0, 3, (2000, 32))
    )
    pivot_table = PivotTable(np.arange(2000), vectors, 32)
    for query_id in range(10):
        ids, _ = pivot_table.top(query_id, vectors[query_id], 5)
        assert [*ids] == [
            row[2] for row in reference_top_k(dict(enumerate(vectors)), query_id, 5)
        ]
    assert pivot_table.scored < 0.1 * 10 * 2000
