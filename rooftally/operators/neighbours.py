"""Exact k-nearest-neighbour join that uses spatial partitioning to prune comparisons.

Space is recursively partitioned into cells until every cell is small. The bounding boxes of each
level are stored in a table. Each point is routed through these levels to its nearest cell, which
gives an upper bound on its search radius, and then to only the other cells that intersect that
radius. Every step is a join on the cell, so the data is never collected on a single node.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from rooftally.operators.blocks import (
    to_list_array,
    list_array_to_matrix,
    block_id,
    count_blocks,
)
from rooftally.operators.cells import Cells, required_tree_depth, knn_excluding_group
from rooftally.operators.joins import broadcast_if_few
from rooftally.workspace import checkpoint

# Number of binary splits per level. Each cell is split at the medians of a sample of its points.
_MIN_HALVINGS, _MAX_HALVINGS = 3, 5
# Keep each sample under 1,000 rows, the threshold for Spark to apply the limit before the shuffle.
_SAMPLES_PER_SUBCELL = 30

_POINT_SCHEMA = "id string, group long, point array<double>, cell long"
_QUERY_SCHEMA = f"{_POINT_SCHEMA}, home long, radius double"
_SEARCH_RESULT_SCHEMA = (
    f"{_QUERY_SCHEMA}, found array<struct<distance:double,id:string>>"
)


def nearest_in_other_groups(
    points: DataFrame, k: int, cell_rows: int = 8192
) -> DataFrame:
    """Find the ``k`` nearest points in other groups for each ``id``, ``group`` and ``point``.

    Returns ``id``, ``rank``, ``neighbour`` and the Euclidean ``distance``. Each task compares at
    most about ``cell_rows`` queries with as many candidates. Reads ``points`` several times, so it
    should be checkpointed.
    """
    points = points.select("id", "group", "point", lit(0).cast("long").alias("cell"))
    candidates = _limit_duplicate_points(points, k)
    candidates, levels = divide_into_cells(candidates, max(cell_rows, 2 * k))

    def search(queries: DataFrame, *, nearest_only: bool) -> DataFrame:
        for boxes in levels:
            route = partial(_route_queries, k=k, nearest_only=nearest_only)
            queries = checkpoint(
                _apply_by_cell(queries, boxes, route, _QUERY_SCHEMA, cell_rows)
            )
        pending = queries.filter("cell != home")
        return _apply_by_cell(
            pending,
            candidates,
            partial(_search_cell, k=k),
            _SEARCH_RESULT_SCHEMA,
            cell_rows,
        )

    initial_queries = points.withColumns(
        {"home": lit(-1).cast("long"), "radius": lit(np.inf)}
    )
    radius = least("radius", get(sort_array("found.distance"), k - 1))
    second_pass_columns = {
        "home": col("cell"),
        "cell": lit(0).cast("long"),
        "radius": radius,
    }
    # Both searches start from a checkpoint, or Spark would constant-fold the cell join key away.
    first_pass = checkpoint(
        search(checkpoint(initial_queries), nearest_only=True).withColumns(
            second_pass_columns
        )
    )
    second_pass = search(first_pass.drop("found"), nearest_only=False)

    distance_window = Window.partitionBy("id").orderBy("distance", "neighbour")
    return (
        first_pass.union(second_pass)
        .select("id", inline("found").alias("distance", "neighbour"))
        .select(
            "id",
            F.row_number().over(distance_window).alias("rank"),
            "neighbour",
            "distance",
        )
        .filter(col("rank") <= k)
    )


def divide_into_cells(
    points: DataFrame, cell_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points in cells of at most ``cell_rows`` rows, and each level's bounding boxes."""
    levels, (max_size, num_dims) = (
        [],
        points.agg(count("*"), F.max(F.size("point"))).first(),
    )
    while not levels or max_size > cell_rows:
        halvings = min(
            max(required_tree_depth(2 * max_size, cell_rows), _MIN_HALVINGS),
            _MAX_HALVINGS,
        )
        sample = _first(
            points, ["cell"], _SAMPLES_PER_SUBCELL << halvings, xxhash64("cell", "id")
        )
        split = partial(_split_cell, halvings=halvings)
        points = checkpoint(
            _apply_by_cell(points, sample, split, _POINT_SCHEMA, cell_rows)
        )
        levels.append(
            checkpoint(_compute_bounding_boxes(points, halvings, num_dims or 0))
        )
        previous_max_size = max_size
        max_size = levels[-1].agg(F.max("size")).first()[0] or 0
        if max_size == previous_max_size > cell_rows:
            raise ValueError(
                f"{max_size} points cannot be told apart; are they all finite?"
            )
    return points, levels


def _limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Cap duplicate points at ``k`` per group and ``2k`` overall, enough for any excluded group."""
    return checkpoint(
        _first(_first(points, ["point", "group"], k, "id"), ["point"], 2 * k, "id")
    )


def _first(
    rows: DataFrame, keys: Sequence[str], limit: int, order: Column | str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return rows.withColumn("turn", row_number).filter(col("turn") <= limit).drop("turn")


def _compute_bounding_boxes(
    points: DataFrame, halvings: int, num_dims: int
) -> DataFrame:
    """Compute the bounds, size, largest group and that group's size for each subcell (``part``)."""

    def bounds_aggs(low: str, high: str) -> list[Column]:
        return [
            array(*(agg_func(col(source)[axis]) for axis in range(num_dims))).alias(
                name
            )
            for agg_func, source, name in ((F.min, low, "low"), (F.max, high, "high"))
        ]

    largest_group = F.max(struct("group_size", "group")).alias("commonest")
    return (
        points.groupBy(col("cell").alias("part"), "group")
        .agg(*bounds_aggs("point", "point"), count("*").alias("group_size"))
        .groupBy("part")
        .agg(
            *bounds_aggs("low", "high"),
            F.sum("group_size").alias("size"),
            largest_group,
        )
        .withColumn("cell", shiftright("part", halvings))
        .select("cell", "part", "low", "high", "size", "commonest.*")
    )


def _apply_by_cell(
    rows: DataFrame,
    side_input: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``func`` to each block of a cell's ``rows`` and a copy of its small ``side_input``."""

    def apply_to_block(block: pa.Table, side_table: pa.Table) -> pa.Table:
        if not (len(block) and len(side_table)):
            return pa.table({})
        point = block["point"].cast(pa.list_(pa.float64()))
        return func(
            _with_columns(block.drop_columns(["blocks", "block"]), point=point),
            side_table,
        )

    block_counts = broadcast_if_few(count_blocks(rows, ["cell"], block_rows))
    salted = rows.join(block_counts, "cell").withColumn("block", block_id("id"))
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    replicated = side_input.join(block_counts, "cell").withColumn(
        "block", all_block_ids
    )
    # Re-alias one side to avoid ambiguous columns, since both may derive from the same DataFrame.
    replicated = replicated.toDF(*replicated.columns)
    cogrouped = salted.groupBy("cell", "block").cogroup(
        replicated.groupBy("cell", "block")
    )
    return cogrouped.applyInArrow(apply_to_block, schema)


def _split_cell(points: pa.Table, sample: pa.Table, halvings: int) -> pa.Table:
    """Assign the points of one cell to its subcells."""
    cells = Cells.fit(list_array_to_matrix(sample.sort_by("id")["point"]), halvings)
    subcell = cells.home(list_array_to_matrix(points["point"])) - (1 << halvings)
    return _with_columns(points, cell=points["cell"].to_numpy() << halvings | subcell)


def _route_queries(
    queries: pa.Table, boxes: pa.Table, k: int, nearest_only: bool
) -> pa.Table:
    """Route a cell's queries to the nearest subcell, or to all subcells in the search radius."""
    points = list_array_to_matrix(queries["point"])[:, None]
    groups = queries["group"].to_numpy()[:, None]
    low = list_array_to_matrix(boxes["low"])
    high = list_array_to_matrix(boxes["high"])
    size, largest_group, group_size = (
        boxes[name].to_numpy() for name in ("size", "group", "group_size")
    )
    max_same_group = np.where(
        groups == largest_group, group_size, np.minimum(group_size, size - group_size)
    )
    min_candidates = size - max_same_group
    min_distances = np.where(
        min_candidates, np.linalg.norm(points - points.clip(low, high), axis=2), np.inf
    )

    # If a box has at least k points from other groups, its farthest corner bounds the radius.
    max_distances = np.linalg.norm(np.maximum(points - low, high - points), axis=2) * (
        1 + 1e-9
    )
    bounds = np.nextafter(
        np.where(min_candidates >= k, max_distances, np.inf).min(axis=1), np.inf
    )
    radii = np.minimum(queries["radius"], bounds)
    mask = min_distances < radii[:, None]
    if nearest_only:
        mask = np.arange(len(boxes)) == min_distances.argmin(axis=1)[:, None]
    query_indexes, box_indexes = np.nonzero(mask)
    return _with_columns(
        queries.take(query_indexes),
        cell=boxes["part"].take(box_indexes),
        radius=radii[query_indexes],
    )


def _search_cell(queries: pa.Table, offered: pa.Table, k: int) -> pa.Table:
    """Add a ``found`` column with each query's nearest neighbours among one cell's points."""
    offered = offered.sort_by("id")
    query_arrays, candidate_arrays = (
        (list_array_to_matrix(t["point"]), t["group"].to_numpy())
        for t in (queries, offered)
    )
    distances, indexes = knn_excluding_group(*query_arrays, *candidate_arrays, k)
    is_valid = np.isfinite(distances)
    ids = offered["id"].take(indexes[is_valid]).combine_chunks()
    neighbours = pa.StructArray.from_arrays(
        [distances[is_valid], ids], ["distance", "id"]
    )
    return _with_columns(queries, found=to_list_array(neighbours, is_valid.sum(axis=1)))


def _with_columns(table: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)
