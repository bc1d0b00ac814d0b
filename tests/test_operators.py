"""Test generic operators against reference implementations, including skew and edge cases."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, median, spark_partition_id

from rooftally.operators import joins
from rooftally.operators.cells import knn_excluding_group
from rooftally.operators.clustering import k_means
from rooftally.operators.dedup import max_row_per_key
from rooftally.operators.joins import join_null_safe, join_on_prefix
from rooftally.operators.neighbours import divide_into_cells, nearest_in_other_groups
from rooftally.operators.ranking import (
    SLICE_COLUMN,
    checkpoint_sorted_slices,
    with_row_numbers,
    with_exact_median,
    with_rank_counts,
)
from tests.builders import collect_row_counts, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, plus null keys, ties and null scores."""
    return spark.range(3001, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', nullif(string(id % 13), '0')) AS team",
        "if(id % 17 = 0, NULL, double(pmod(hash(id), if(id % 3 = 0, 5, 9000)))) AS score",
    )


def test_max_row_per_key_keeps_whole_rows_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", None, "y"),
        (None, None, "z"),
        (None, None, "z"),
    ]
    df = spark.createDataFrame(rows, "key string, turn int, value string")
    assert collect_row_counts(max_row_per_key(df, ["key"], ["turn"])) == {
        ("a", 2, None): 1,
        (None, None, "z"): 1,
    }


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, a int")
    right_df = spark.createDataFrame([(None, 3)], "key string, b int")
    joined_df = join_null_safe(left_df, right_df, ["key"], "left")
    assert set(collect_tuples(joined_df)) == {(None, 1, 3), ("", 2, None)}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_distributes_hot_key(
    skewed, many_partitions, configure, monkeypatch, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    lookup_df = skewed.where("team <> '7'").groupBy("team").count()
    joined_df = joins.join_skewed(skewed, lookup_df, ["team"], how, spread_by="id")
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed.join(lookup_df, "team", how)
    )
    partition_sizes = (
        joined_df.groupBy(spark_partition_id()).agg(count("count")).collect()
    )
    assert max(size for _, size in partition_sizes) < 750


def test_salt_buckets_grow_when_hot_keys_exceed_limit(
    skewed, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "BUSY_KEYS", 3)
    lookup_df = skewed.groupBy("team").count().hint("merge")
    joined_df = joins.join_salted(skewed, lookup_df, ["team"], spread_by="id")
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed.join(lookup_df, "team")
    )
    assert (
        joined_df.where("team = 'hot'").select(spark_partition_id()).distinct().count()
        > 3
    )


def test_prefix_join_is_literal_and_anchored(spark):
    names = ["Oak town", "New Oak town", "St. Ives", "Sta Ives", "Élan (x)", "Oa"]
    prefixes = [
        "Oak",
        "Oak town",
        "oak",
        "St.",
        "Élan (",
        "",
        None,
        "Oak town and more",
    ]
    names_df = spark.createDataFrame(
        [(2, "Oak"), *((1, n) for n in names)], "k int, name string"
    )
    prefixes_df = spark.createDataFrame(
        [(1, prefix) for prefix in prefixes], "k int, start string"
    )
    matches_df = join_on_prefix(names_df, prefixes_df, ["k"], "name", "start").select(
        "name", "start"
    )
    assert collect_row_counts(matches_df) == {
        (n, p): 1 for n in names for p in prefixes if p and n.startswith(p)
    }


def test_row_numbers_across_slices_match_window_function(skewed, many_partitions):
    sliced_df = checkpoint_sorted_slices(skewed.orderBy("team", desc("score"), "id"))
    assert sliced_df.where("team = 'hot'").select(SLICE_COLUMN).distinct().count() > 2
    row_number = F.row_number().over(
        Window.partitionBy("team").orderBy(desc("score"), "id")
    )
    assert collect_row_counts(
        with_row_numbers(sliced_df, ["team"])
    ) == collect_row_counts(skewed.withColumn("position", row_number))


def test_rank_counts_match_brute_force(skewed, many_partitions):
    rows = with_rank_counts(skewed, "score", {"own": ["team"], "overall": []}).collect()
    assert len(rows) == 3001
    scores = np.array([row.score for row in rows], float)
    teams = np.array([str(row.team) for row in rows])
    for row in rows:
        for rank_counts, peers in (
            (row.own, scores[teams == str(row.team)]),
            (row.overall, scores),
        ):
            if row.score is None:
                assert rank_counts is None
            else:
                expected = (
                    (peers < row.score).sum(),
                    (peers > row.score).sum(),
                    (peers >= 0).sum(),
                )
                assert tuple(rank_counts) == expected


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(skewed, accuracy):
    expected_df = skewed.withColumn(
        "middle", median("score").over(Window.partitionBy("team"))
    )
    actual_df = with_exact_median(skewed, "team", col("score"), "middle", accuracy)
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def compute_pairwise_distances(points, groups):
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    distances[groups[:, None] == groups] = np.inf
    return distances


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 1200),
    st.integers(1, 9),
    st.sampled_from([2, 1000]),
)
def test_local_knn_matches_brute_force(seed, num_points, num_groups, grid_size):
    random = np.random.default_rng(seed)
    points = random.integers(0, grid_size, (num_points, 3)).astype(float)
    groups = random.integers(0, num_groups, num_points)
    distances, _ = knn_excluding_group(points, groups, points, groups, 4)
    padded = np.hstack(
        [compute_pairwise_distances(points, groups), np.full((num_points, 4), np.inf)]
    )
    np.testing.assert_allclose(np.sort(distances), np.sort(padded)[:, :4])


def scattered(random):
    return random.normal(size=(900, 4)), random.integers(0, 40, 900)


def one_group_far_off(random):
    points, groups = scattered(random)
    points[:400] += 50
    groups[:400] = -7
    return points, groups


def many_equal_points(random):
    points, groups = scattered(random)
    points[:300] = 0
    groups[:280] = 3
    return points, groups


def hardly_any_outsiders(random):
    return scattered(random)[0], np.array([1, 1, 2] + [0] * 897)


@pytest.mark.parametrize(
    "layout", [scattered, one_group_far_off, many_equal_points, hardly_any_outsiders]
)
def test_knn_join_across_cells_is_exact(spark, layout):
    points, groups = layout(np.random.default_rng(5))
    ids = [f"{i:03d}" for i in range(len(points))]
    table = pa.table({"id": ids, "group": groups, "point": list(points)})
    neighbours = nearest_in_other_groups(spark.createDataFrame(table), 5, cell_rows=100)
    neighbours = neighbours.orderBy("id", "rank").toArrow().to_pandas()

    distances = compute_pairwise_distances(points, groups)
    expected = np.sort(distances)[:, :5]
    np.testing.assert_allclose(neighbours.distance, expected[np.isfinite(expected)])
    pair_indices = neighbours.id.astype(int), neighbours.neighbour.astype(int)
    np.testing.assert_allclose(neighbours.distance, distances[pair_indices])
    assert not neighbours.duplicated(["id", "neighbour"]).any()


def test_cells_are_subdivided_until_within_row_limit(spark):
    points_df = spark.range(30_000).selectExpr(
        "string(id) id",
        "id % 9 group",
        "array(exp(id % 173), id * 1D) point",
        "0L cell",
    )
    assigned_df, levels = divide_into_cells(points_df, 100)
    cell_sizes = [size for _, size in assigned_df.groupBy("cell").count().collect()]
    assert len(levels) > 1 and max(cell_sizes) <= 100 and sum(cell_sizes) == 30_000


@pytest.mark.parametrize("seed", range(3))
def test_k_means_isolates_small_outlier_cluster(spark, tmp_path, seed):
    random = np.random.default_rng(seed)
    labels = np.append(random.integers(0, 6, 100_000), [6] * 30)
    points = np.vstack([20 + 4 * np.eye(6), [95] * 6])[labels] + random.normal(
        size=(len(labels), 6)
    )
    pq.write_table(
        pa.table({"point": list(points)}), tmp_path / "points.parquet", 20_000
    )
    clustered_df, _ = k_means(spark.read.parquet(str(tmp_path)), 6, seed=seed)

    # The optimal clustering for k=6 follows the true labels, with two large clusters merged.
    clusters = [points[np.maximum(labels, 1) == label] for label in range(1, 7)]
    optimal_inertia = sum(
        len(members) * members.var(axis=0).sum() for members in clusters
    )
    assert (
        clustered_df.agg(F.sum(F.pow("distance", 2))).first()[0]
        <= 1.05 * optimal_inertia
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_k_means_finds_one_cluster_per_distinct_point_despite_skew(spark, distinct):
    df = spark.range(5000).selectExpr(
        f"array(double(if(id < {distinct}, id, 0)), 1D) AS point"
    )
    clustered_df, centroids = k_means(df, 6)
    assert len(centroids) == distinct
    assert set(collect_tuples(clustered_df.drop("point"))) == {
        (n, 0.0) for n in range(distinct)
    }
