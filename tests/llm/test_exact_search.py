"""Tests for pivot-table search against a brute-force reference using Python integers."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm.exact_search import PivotIndex, quantize_vectors
from rooftally.llm.pivot_table import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    PivotTable,
    choose_pivots,
    compute_pivot_distances,
    compute_score_upper_bounds,
)


def clipped_dot_product(left, right):
    return min(
        max(sum(a * b for a, b in zip(left, right)), LOWEST_SCORE), HIGHEST_SCORE
    )


def reference_search(vectors, query_ids, k):
    rows = []
    for query_id in sorted(query_ids):
        scored = sorted(
            (-clipped_dot_product(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        rows += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(scored[:k], start=1)
        ]
    return rows


def search(spark, rows, every, k, scale=1, **options):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    conflicting_df = df.selectExpr(
        "*", "1 AS vector", "2 AS score", "3 AS pivot", "4 AS query_id"
    )
    vectors = quantize_vectors(conflicting_df, scale)
    result = PivotIndex.build(vectors, k, **options).search(
        vectors.filter(f"vec_id % {every} = 0")
    )
    return sorted(map(tuple, result.collect()))


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.floor(
        centroids[rng.integers(12, size=count)] + rng.normal(size=(count, 16)) * 15
    )


def test_search_handles_ties_and_duplicate_skew_across_many_blocks(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (900, 6)) * rng.integers(1, 4, (900, 1))
    matrix[::3] = 9
    rows = list(enumerate(matrix.astype(float).tolist(), start=-100))
    actual = search(spark, rows, every=7, k=5, pivots=4, block_numbers=400)
    vectors = dict(enumerate(matrix.tolist(), start=-100))
    assert actual == reference_search(vectors, [n for n in vectors if n % 7 == 0], 5)


def test_search_prunes_blocks_from_other_clusters(spark, monkeypatch):
    queries_per_block = []
    original_visit = PivotIndex._visit

    def visit_spy(index, queries, store):
        queries_per_block.append(queries.count() / index.boxes.count())
        return original_visit(index, queries, store)

    monkeypatch.setattr(PivotIndex, "_visit", visit_spy)
    matrix = make_clustered_vectors(2000)
    actual = search(spark, list(enumerate(matrix.tolist())), every=50, k=5)
    vectors = dict(enumerate(matrix.astype(int).tolist()))
    assert actual == reference_search(vectors, range(0, 2000, 50), 5)
    assert sum(queries_per_block) < 0.25 * 40


def test_pivot_table_prunes_most_vectors_before_scoring():
    matrix = make_clustered_vectors(4000).astype(np.int64)
    distances = compute_pivot_distances(matrix, choose_pivots(matrix[:500], 32))
    table = PivotTable(np.arange(4000), matrix, distances)
    for query_id in range(20):
        result = table.nearest(
            query_id, matrix[query_id], distances[query_id], 5, LOWEST_SCORE
        )
        ranked_ids = np.argsort(-(matrix @ matrix[query_id]), kind="stable")
        assert result.ids.tolist() == ranked_ids[ranked_ids != query_id][:5].tolist()
        assert result.evaluated < 500


@settings(deadline=None)
@given(st.sampled_from([3, 2**20, 2**40, 2**62]), st.data())
def test_score_upper_bound_holds_at_any_magnitude(max_magnitude, data):
    vector_strategy = st.lists(
        st.integers(-max_magnitude, max_magnitude), min_size=2, max_size=2
    )
    vectors = data.draw(st.lists(vector_strategy, min_size=2, max_size=50))
    matrix = np.array(vectors)
    distances = compute_pivot_distances(matrix, choose_pivots(matrix, 4))
    low, high = (agg_fn(distances[1:], axis=0)[:, None] for agg_fn in (np.min, np.max))
    assert compute_score_upper_bounds(distances[0], low, high) >= max(
        clipped_dot_product(vectors[0], v) for v in vectors[1:]
    )
    table = PivotTable(np.arange(len(matrix)), matrix, distances)
    result = table.nearest(0, matrix[0], distances[0], 3, LOWEST_SCORE)
    expected = reference_search(dict(enumerate(vectors)), [0], 3)
    assert list(zip(result.ids, result.scores)) == [row[2:] for row in expected]


def test_search_handles_edge_case_vectors(spark):
    invalid = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 0.0]),
        (4, [-math.inf]),
        (None, [1.0]),
    ]
    valid = {
        5: [0.0, 0.0],
        6: [],
        7: [-0.001, 0.5],
        8: [1.0, 2.0, 3.0],
        9: [1e30, 1.0],
        10: [4e6],
    }
    rows = [*invalid, *valid.items(), (7, [-0.001, 0.5]), (8, [0.5])]
    vectors = {
        n: [min(math.floor(256 * x), HIGHEST_SCORE) for x in v]
        for n, v in valid.items()
    }
    assert search(spark, rows, every=1, k=9, scale=256) == reference_search(
        vectors, vectors, 9
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [2.0])]])
def test_search_returns_no_rows_without_vectors_candidates_or_queries(spark, rows):
    assert search(spark, rows, every=2, k=5) == []
