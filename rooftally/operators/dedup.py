"""Deduplicate by aggregation, so that duplicates are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct, xxhash64

from rooftally.schemas import OBSERVATION_KEY


def distinct_observations(observations: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the observation key and ``columns``, dropping duplicates from repeated fetches."""
    return observations.select(*OBSERVATION_KEY, *columns).distinct()


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimised for aggregates over strings, structs or arrays.

    Spark uses sort-based aggregation for these, which is slow when codes and names share long
    prefixes. Sorting by the key hash first resolves nearly every comparison with a single integer.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    return hashed.groupBy("_key_hash", *keys).agg(*aggregates).drop("_key_hash")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return each key's row with the highest ``order_by``. Null keys are kept; nulls rank lowest."""
    payload = struct(*(name for name in df.columns if name not in keys))
    max_rows = aggregate_by_key(
        df, keys, max_by(payload, struct(*order_by)).alias("_winner")
    )
    return max_rows.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )
