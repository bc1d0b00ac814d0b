"""Tests for neighbour graph construction and search against brute-force inner products."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from rooftally.llm import neighbour_graph
from rooftally.llm.graph_blocks import Block
from rooftally.llm.neighbour_graph import (
    NeighbourGraph,
    find_nearest_neighbours,
    filter_valid_vectors,
)
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return filter_valid_vectors(with_conflicting_columns(df))


def compute_recall(rows, matrix, k):
    hits = []
    for query_id in {row.query_id for row in rows}:
        scores = matrix @ matrix[query_id]
        expected_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        actual = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in actual] == list(range(1, k + 1))
        assert [row.score for row in actual] == pytest.approx(
            [scores[row.vec_id] for row in actual]
        )
        assert actual == sorted(actual, key=lambda row: (-row.score, row.vec_id))
        hits += [row.vec_id in expected_ids for row in actual]
    return np.mean(hits)


def test_recall_on_clusters_with_varying_norms_and_hot_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "_VISITS_PER_GROUP", 100)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) + 2 * rng.normal(size=(6, 24)).repeat(
        500, axis=0
    )
    matrix *= rng.lognormal(0, 0.4, size=(3000, 1))
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    graph = NeighbourGraph.build(vectors, 10, degree=16)
    rows = graph.search(vectors.filter("vec_id % 20 = 0"), beam=64).collect()
    assert len(rows) == 1500 and compute_recall(rows, matrix, 10) >= 0.95


def get_shuffled_columns(plan):
    names = set(plan.schema().fieldNames()) if plan.nodeName() == "Exchange" else set()
    children = plan.children()
    return names.union(
        *(get_shuffled_columns(children.apply(n)) for n in range(children.size()))
    )


def test_search_shuffles_queries_but_not_graph(spark, monkeypatch):
    matrix = np.random.default_rng(2).normal(size=(200, 8))
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    graph = NeighbourGraph.build(vectors, 5)
    shuffled_columns = set()
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan()
        shuffled_columns.update(get_shuffled_columns(plan.initialPlan()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert graph.search(vectors.filter("vec_id % 20 = 0")).count() == 50
    assert "code" in shuffled_columns and "data" not in shuffled_columns


def test_reported_recall_matches_true_recall(spark):
    matrix = np.random.default_rng(1).normal(size=(2000, 64))
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    rows = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 20
    ).collect()
    assert rows[0].recall == pytest.approx(compute_recall(rows, matrix, 20))
    assert rows[0].recall >= 0.93


def test_full_precision_vectors_recover_neighbours_lost_to_quantization(spark):
    matrix = np.random.default_rng(3).normal(size=(1000, 32))
    matrix[:, 0] = 1000
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    rows = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 20, beam=512
    ).collect()
    assert compute_recall(rows, matrix, 20) >= 0.93


def test_search_raises_when_min_recall_is_unreachable(spark):
    vectors = embeddings(spark, [(0, [1.0]), (1, [2.0])])
    with pytest.raises(RuntimeError, match="recall of 1.000"):
        find_nearest_neighbours(vectors, vectors, 1, min_recall=1.1)


def test_search_supports_mixed_vector_dimensions(spark):
    vectors = embeddings(
        spark, enumerate([[1.0, 1.0], [2.0, 1.0], [4.0], [0.0, 2.0, 9.0]])
    )
    rows = find_nearest_neighbours(vectors, vectors.filter("vec_id = 0"), 5).collect()
    assert [(row.vec_id, row.score) for row in sorted(rows)] == [(2, 4), (1, 3), (3, 2)]


def test_local_join_skips_previously_compared_pairs():
    ids = np.arange(4)
    codes = np.ones((4, 2), np.int8)
    weights = np.ones(4, np.float32)
    min_scores = np.full(4, -np.inf, np.float32)
    candidates = Block(
        ids[:1], ids[None], ids, codes, weights, min_scores, ids[None] == 0
    ).introduce(3)
    assert candidates["links"].to_pylist() == [[1, 2, 3], [0], [0], [0]]


def test_search_breaks_ties_by_lowest_id_and_excludes_invalid_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, 0.0], [9.0, None], [9.0, nan], [inf, 1.0]]
    rows = [(n, [1.0, 0.0]) for n in range(50)] + list(enumerate(invalid, 100))
    rows += [(60, [2.0, 1.0]), (60, [2.0, 1.0]), (61, [-1.0, 0.0]), (None, [9.0, 9.0])]
    vectors = embeddings(spark, rows)
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id IN (0, 40, 61, 102)"), 3
    )
    assert [
        (row.query_id, row.vec_id, row.score) for row in sorted(result.collect())
    ] == [
        *[(0, 60, 2), (0, 1, 1), (0, 2, 1)],
        *[(40, 60, 2), (40, 0, 1), (40, 1, 1)],
        *[(61, 0, -1), (61, 1, -1), (61, 2, -1)],
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_vectors(spark, count):
    vectors = embeddings(spark, [(n, [1.0, float(n)]) for n in range(count)])
    assert find_nearest_neighbours(vectors, vectors, 20).count() == count * (count - 1)
