"""Derive suppressed counts from parent totals and child subcategories."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from rooftally.functions.labels import parent_path, extract_table_id, strip_colons
from rooftally.operators.blocks import to_list_array
from rooftally.operators.dedup import aggregate_by_key
from rooftally.operators.joins import broadcast_if_small, join_variables
from rooftally.sources.extracts import filter_observations

NESTED_TABLES = ("B25095", "B25106")
_FILLED_SCHEMA = "array<struct<node:int,estimate:double,filled_in_round:int>>"


def fill_from_totals(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each missing count in the nested tables, with its value and fill round if derivable.

    Each geography's table is a tree no larger than the catalog, so it is collected into one row
    and solved locally. This takes one shuffle regardless of the number of rounds.
    """
    path = strip_colons(col("label"))
    node = struct("variable", path.alias("path"), parent_path(path).alias("parent"))
    parents = transform(
        "nodes.parent",
        lambda parent: coalesce(array_position("nodes.path", parent), lit(0)) - 1,
    )
    trees = (
        filter_observations(
            catalog.withColumn("table_id", extract_table_id(col("variable"))),
            tables=NESTED_TABLES,
        )
        .groupBy("acs_year", "table_id")
        .agg(sort_array(collect_list(node)).alias("nodes"))
        .select(
            "acs_year",
            "table_id",
            col("nodes.variable").alias("codes"),
            parents.alias("up"),
        )
    )
    nodes = trees.select("acs_year", posexplode("codes").alias("node", "variable"))
    node_entry = when(col("node").isNotNull(), struct("node", "estimate"))
    geographies = aggregate_by_key(
        join_variables(
            filter_observations(observations, tables=NESTED_TABLES), nodes, "left"
        ),
        ["acs_year", "table_id", "geoid"],
        map_from_entries(collect_set(node_entry)).alias("known"),
    )
    counts = transform("codes", lambda _, index: try_element_at("known", index))
    return (
        geographies.join(broadcast_if_small(trees), ["acs_year", "table_id"])
        .select("*", inline(arrow_udf(_fill_trees, _FILLED_SCHEMA)(counts, "up")))
        .withColumn("variable", get("codes", "node"))
        .select("acs_year", "geoid", "variable", "estimate", "filled_in_round")
    )


def _fill_trees(counts: pa.Array, parents: pa.Array) -> pa.Array:
    """Fill missing counts in a batch of trees. ``parents`` holds parent indexes, -1 for roots."""
    sizes = np.asarray(counts.value_lengths())
    tree_ids = np.repeat(np.arange(len(sizes)), sizes)
    tree_offsets = (np.cumsum(sizes) - sizes)[tree_ids]
    # Append a sentinel node as the parent of all roots; its value always stays NaN.
    values = np.append(np.asarray(counts.flatten()), np.nan)
    parent_idx = np.asarray(parents.flatten())
    parent_idx = np.where(parent_idx < 0, len(tree_ids), parent_idx + tree_offsets)
    node_values = values[:-1]
    missing_idx = np.flatnonzero(np.isnan(node_values))
    fill_rounds = np.zeros(len(node_values), np.int32)

    for round_num in range(1, sizes.max(initial=0) + 1):
        is_missing = np.isnan(node_values)
        num_children = np.bincount(parent_idx, minlength=len(values))
        num_missing = np.bincount(parent_idx, is_missing, len(values))
        child_sums = np.bincount(parent_idx, np.nan_to_num(node_values), len(values))
        from_children = is_missing & ((num_children > 0) & (num_missing == 0))[:-1]
        from_parent = (
            is_missing & ~np.isnan(values[parent_idx]) & (num_missing[parent_idx] == 1)
        )
        can_fill = from_children | from_parent
        if not can_fill.any():
            break
        node_values[can_fill] = np.where(
            from_children, child_sums[:-1], values[parent_idx] - child_sums[parent_idx]
        )[can_fill]
        fill_rounds[can_fill] = round_num

    is_unresolved = fill_rounds[missing_idx] == 0
    columns = {
        "node": pa.array(missing_idx - tree_offsets[missing_idx], pa.int32()),
        "estimate": pa.array(node_values[missing_idx], mask=is_unresolved),
        "filled_in_round": pa.array(fill_rounds[missing_idx], mask=is_unresolved),
    }
    entries = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return to_list_array(
        entries, np.bincount(tree_ids[missing_idx], minlength=len(sizes))
    )
