"""Row numbers, ranks and medians within groups of any size.

A plain window sends a whole group to one task. Here the sorted rows are range-partitioned into
*slices* of similar size, regardless of group. Each slice is processed independently, and only one
summary row per group and slice is needed to compute cumulative offsets across slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from rooftally.operators.joins import broadcast_if_few, join_null_safe
from rooftally.workspace import checkpoint

SLICE_COLUMN = "_slice"
_SERIAL_COLUMN = "_serial"


def checkpoint_sorted_slices(sorted_df: DataFrame) -> DataFrame:
    """Materialize the partitions of a sorted DataFrame as slices, numbered in sort order.

    The checkpoint is needed because Spark resamples the partition boundaries each time a sort runs.
    """
    slice_columns = {
        SLICE_COLUMN: spark_partition_id(),
        _SERIAL_COLUMN: monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(slice_columns))


def with_row_numbers(sliced: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add a 1-based ``position`` per group. ``sliced`` must be sorted by ``group_keys`` first."""
    sizes = sliced.groupBy(*group_keys, SLICE_COLUMN).agg(
        count("*").alias("_rows"), F.min(_SERIAL_COLUMN).alias("_first")
    )
    preceding_count = _sum_preceding("_rows", group_keys, SLICE_COLUMN)
    offsets = sizes.select(
        *group_keys, SLICE_COLUMN, (preceding_count - col("_first") + 1).alias("_shift")
    )
    return (
        join_null_safe(sliced, offsets, [*group_keys, SLICE_COLUMN])
        .withColumn("position", col(_SERIAL_COLUMN) + col("_shift"))
        .drop(SLICE_COLUMN, _SERIAL_COLUMN, "_shift")
    )


def with_rank_counts(
    df: DataFrame, value: str, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a struct of ``below``, ``above`` and ``total`` row counts for each named grouping.

    Rows without a ``value`` get null and are not counted. Equal values are aggregated before
    sorting, and all groupings share one sort. If many rows share a value, adaptive query execution
    handles the skew when the counts are joined back. Reads ``df`` twice.
    """
    keys = sorted({key for grouping in groupings.values() for key in grouping})
    groups = {
        name: struct(
            lit(name).alias("_grouping"),
            *(when(lit(key in grouping), col(key)).alias(key) for key in keys),
        )
        for name, grouping in groupings.items()
    }
    group_values = df.select(explode(array(*groups.values())).alias("_group"), value)
    rank_counts = _compute_rank_counts(
        group_values.dropna().groupBy("_group", value).count(), value
    )
    for name, group in groups.items():
        df = (
            df.withColumn("_group", group)
            .join(
                rank_counts.withColumnRenamed("_standing", name),
                ["_group", value],
                "left",
            )
            .select(*df.columns, name)
        )
    return df


def with_exact_median(
    df: DataFrame, group_key: str, value: Column, name: str, accuracy: int = 10_000
) -> DataFrame:
    """Add the exact median of ``value`` per ``group_key`` to each row. Reads ``df`` three times.

    Spark's ``median`` holds all of a group's distinct values in one task. Instead, a mergeable
    quantile sketch first finds a narrow range that must contain the median. Clamping to that range
    preserves the median and leaves only a few distinct values per ``accuracy`` rows.
    """
    margin = 3 / accuracy
    quantiles = percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    bounds = checkpoint(df.groupBy(group_key).agg(quantiles.alias("_band")))
    clamped = least(greatest(value, col("_band")[0]), col("_band")[1])
    medians = checkpoint(
        join_null_safe(
            df.filter(value.isNotNull()), broadcast_if_few(bounds), [group_key]
        )
        .groupBy(group_key, clamped.alias("_clamped"))
        .count()
        .groupBy(group_key)
        .agg(percentile("_clamped", 0.5, col("count")).alias(name))
    )
    return join_null_safe(df, broadcast_if_few(medians), [group_key], "left")


def _compute_rank_counts(value_counts: DataFrame, value: str) -> DataFrame:
    """Compute the rank counts (``_standing``) from the ``count`` of each ``_group`` and value."""
    sliced = checkpoint_sorted_slices(value_counts.orderBy("_group", value))
    sizes = sliced.groupBy("_group", SLICE_COLUMN).agg(F.sum("count").alias("_rows"))
    offsets = sizes.withColumns(
        {
            "_offset": _sum_preceding("_rows", ["_group"], SLICE_COLUMN),
            "total": F.sum("_rows").over(Window.partitionBy("_group")),
        }
    )
    above = col("total") - col("below") - col("count")
    return (
        sliced.join(offsets, ["_group", SLICE_COLUMN])
        .withColumn(
            "below",
            col("_offset") + _sum_preceding("count", ["_group", SLICE_COLUMN], value),
        )
        .withColumn("_standing", struct("below", above.alias("above"), "total"))
        .select("_group", value, "_standing")
    )


def _sum_preceding(column: str, group_keys: Sequence[str], order_by: str) -> Column:
    """Sum ``column`` over the preceding rows in the group; ``order_by`` must have no ties."""
    return F.sum(column).over(Window.partitionBy(*group_keys).orderBy(order_by)) - col(
        column
    )
