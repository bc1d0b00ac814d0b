"""Deterministic k-means that is independent of input order and partitioning.

MLlib samples initial centres per partition, so its clusters depend on the file layout. Here,
several k-means++ runs sample their centres from all rows by hash. The runs share one pass over
the data per iteration, and the run with the lowest total cost is selected. Only centres and sums
are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    lit,
    max_by,
    sqrt,
)

from rooftally.operators.blocks import list_array_to_matrix, matrix_to_list_array

NUM_RUNS = 12
# Round means and costs to this many digits so that summation order does not affect the result.
_DIGITS = 9


def k_means(
    df: DataFrame,
    k: int,
    *,
    seed: int = 0,
    max_passes: int = 30,
    tolerance: float = 3e-3,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``df`` by its array column ``point``. The input should be checkpointed.

    Returns the rows with their ``cluster`` and ``distance`` from its mean, plus the means. A run
    converges when the relative decrease in its sum of squared distances is within ``tolerance``.
    """
    centres = _init_centres(df, k, seed)
    if not centres.size:
        return df.withColumns({"cluster": lit(0), "distance": lit(0.0)}), centres[0]

    means, costs, improvements = _cluster_means(df, centres)
    active_runs = np.flatnonzero(improvements > tolerance)
    for _ in range(max_passes):
        if not len(active_runs):
            break
        new_means, new_costs, improvements = _cluster_means(df, means[active_runs])
        # Stop a run at its previous state if the update would produce an empty cluster.
        is_valid = ~np.isnan(new_costs)
        active_runs = active_runs[is_valid]
        improvements = improvements[is_valid]
        centres[active_runs] = means[active_runs]
        means[active_runs], costs[active_runs] = (
            new_means[is_valid],
            new_costs[is_valid],
        )
        active_runs = active_runs[improvements > tolerance]

    best_run = np.argmin([float(f"{cost:.{_DIGITS}g}") for cost in costs])
    sq_dists = _squared_distances(centres[best_run])
    cluster = (array_position(sq_dists, array_min(sq_dists)) - 1).cast("int")
    distance = sqrt(_squared_distances(means[best_run])[col("cluster")])
    return (
        df.withColumn("cluster", cluster).withColumn("distance", distance),
        means[best_run],
    )


def _init_centres(df: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample ``k`` distinct initial centres per run, or all distinct points if there are fewer."""
    centres = np.empty((NUM_RUNS, 0, 0))
    # Duplicate points hash to the same value, so deduplicate them and weight by count.
    point_counts = df.groupBy("point").count().persist()
    try:
        for step in range(k):
            sampled = _sample_next_centres(point_counts, centres, f"{seed}, {step}")
            if sampled is None:
                break
            centres = np.concatenate([centres, sampled], axis=1) if step else sampled
    finally:
        point_counts.unpersist()
    return centres.copy()


def _sample_next_centres(
    point_counts: DataFrame, centres: np.ndarray, seeds: str
) -> np.ndarray | None:
    """Sample one new centre per run, weighted by squared distance to the run's nearest centre."""

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = list_array_to_matrix(batch["point"])
            weights = np.asarray(batch["count"])[:, None]
            if centres.size:
                weights = weights * _squared_distances_numpy(points, centres).min(
                    axis=2
                )
            priorities = weights / -np.log(list_array_to_matrix(batch["chances"]))
            max_priorities = priorities.max(axis=0)
            candidates = matrix_to_list_array(points[priorities.argmax(axis=0)])
            yield pa.record_batch(
                {"run": range(NUM_RUNS), "speed": max_priorities, "point": candidates}
            )

    uniform_exprs = (
        f"(shiftrightunsigned(xxhash64({seeds}, {run}, point), 12) + 0.5D) / {2.0**52}D"
        for run in range(NUM_RUNS)
    )
    sampled = (
        point_counts.withColumn("chances", expr(f"array({', '.join(uniform_exprs)})"))
        .mapInArrow(sample_candidates, "run long, speed double, point array<double>")
        .filter("speed > 0")
        .groupBy("run")
        .agg(max_by("point", "speed").alias("point"))
        .toArrow()
    )
    return (
        list_array_to_matrix(sampled.sort_by("run")["point"])[:, None]
        if len(sampled)
        else None
    )


def _cluster_means(df: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute each run's cluster means, the resulting cost and the relative cost reduction.

    All three are NaN for a run with an empty cluster.
    """
    num_runs, k, num_dims = centres.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = list_array_to_matrix(batch["point"])
            sq_dists = _squared_distances_numpy(points, centres)
            cluster_ids = (sq_dists.argmin(axis=2) + k * np.arange(num_runs)).ravel()
            weights = [
                None,
                sq_dists.min(axis=2).ravel(),
                *points.T.repeat(num_runs, axis=1),
            ]
            sums = np.ravel(
                [np.bincount(cluster_ids, weight, num_runs * k) for weight in weights]
            )
            yield pa.record_batch({"cell": range(len(sums)), "part": sums})

    grouped = (
        df.select("point")
        .mapInArrow(compute_partial_sums, "cell long, part double")
        .groupBy("cell")
    )
    totals = (
        grouped.agg(F.sum("part").alias("total")).toArrow().sort_by("cell")["total"]
    )
    sizes, costs, *sums = np.asarray(totals).reshape(2 + num_dims, num_runs, k)
    means = (np.stack(sums, axis=2) / np.where(sizes, sizes, np.nan)[..., None]).round(
        _DIGITS
    )
    reduction = (sizes * ((means - centres) ** 2).sum(axis=2)).sum(axis=1)
    cost = costs.sum(axis=1)
    return means, cost - reduction, reduction / np.where(cost, cost, np.inf)


def _squared_distances_numpy(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute squared distances by point, run and centre, in the SQL version's summation order."""
    axes = zip(points.T, np.moveaxis(centres, 2, 0))
    return sum(np.subtract.outer(*axis) ** 2 for axis in axes)


def _squared_distances(centres: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centre)
        )
        for centre in centres.tolist()
    )
    return expr(f"array({', '.join(distance_exprs)})")
