"""Cogroup two tables with bounded task size, regardless of key skew."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from rooftally.llm.frames import Materializer, estimate_num_partitions
from rooftally.operators.joins import broadcast_if_few

_GRID_AXES = ("_across", "_down")
_CELLS_PER_TASK = 4


class JoinSide(NamedTuple):
    """One join input, hash-partitioned on ``identity`` into blocks of about ``block_rows`` rows."""

    rows: DataFrame
    identity: str
    block_rows: Column | int


def cogroup_in_blocks(
    left: JoinSide, right: JoinSide, keys: Sequence[str], materializer: Materializer
) -> PandasCogroupedOps:
    """Cogroup so that each left/right pair of rows with equal ``keys`` is in exactly one group.

    Each key's blocks form a grid, and a block is replicated once per block of the other side, so
    only hot keys incur replication. With no keys, all rows share one grid. Both sides are scanned
    twice, and either side of a group may be empty.
    """
    sides = dict(zip(_GRID_AXES, (left, right)))
    block_counts = [
        side.rows.groupBy(*keys).agg(ceil(count("*") / side.block_rows).alias(axis))
        for axis, side in sides.items()
    ]
    if keys:
        grid_shapes_df = materializer(block_counts[0].join(block_counts[1], list(keys)))
        num_cells = (
            grid_shapes_df.agg(F.sum(col(_GRID_AXES[0]) * col(_GRID_AXES[1]))).first()[
                0
            ]
            or 0
        )
        grid_shapes_df = broadcast_if_few(grid_shapes_df)
        dfs_with_shape = [
            side.rows.join(grid_shapes_df, list(keys)) for side in sides.values()
        ]
    else:
        left_blocks, right_blocks = (
            max(count_df.first()[0], 1) for count_df in block_counts
        )
        num_cells = left_blocks * right_blocks
        shape_columns = dict(zip(_GRID_AXES, map(lit, (left_blocks, right_blocks))))
        dfs_with_shape = [
            side.rows.withColumns(shape_columns) for side in sides.values()
        ]

    num_partitions = estimate_num_partitions(
        left.rows.sparkSession, num_cells, _CELLS_PER_TASK
    )
    grouped = []
    for df, axis, other_axis in zip(dfs_with_shape, _GRID_AXES, reversed(_GRID_AXES)):
        block_id = pmod(xxhash64(lit(axis), sides[axis].identity), col(axis))
        other_block_ids = explode(sequence(lit(0).cast("long"), col(other_axis) - 1))
        replicated_df = (
            df.withColumn(axis, block_id)
            .withColumn(other_axis, other_block_ids)
            .toDF(*df.columns)
        )
        grouped.append(
            replicated_df.repartition(num_partitions, *keys, *_GRID_AXES).groupBy(
                *keys, *_GRID_AXES
            )
        )
    return grouped[0].cogroup(grouped[1])
