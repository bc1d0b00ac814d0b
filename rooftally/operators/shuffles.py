"""Shuffles that bound the rows per task and send values shared by observations only once.

Observations take a few bytes per row on disk and hundreds in an aggregation. Scans and adaptive
query execution size tasks by bytes, so those tasks run out of memory and spill.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    concat,
    flatten,
    inline_outer,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from rooftally import schemas

ROWS_PER_TASK = 250_000
# Steps over all observations use larger tasks to avoid small files and shuffle blocks.
OBSERVATIONS_PER_TASK = 1_250_000
# Columns shared by all observations of the same survey table, geography and release.
BUNDLE_KEY = (
    "acs_year",
    "table_id",
    "geo_level",
    "state_fips",
    "county_fips",
    "geoid",
    "geo_name",
)
GEOGRAPHY_HASH_COLUMN = "_subject"


def estimate_num_tasks(*dfs: DataFrame, rows_per_task: int | None = None) -> int:
    """Estimate the task count, with at least one per core. ``dfs`` should be cheap to count."""
    num_tasks = ceil(sum(df.count() for df in dfs) / (rows_per_task or ROWS_PER_TASK))
    return max(num_tasks, dfs[0].sparkSession.sparkContext.defaultParallelism)


def repartition_by_geography(observations: DataFrame) -> DataFrame:
    """Repartition so that grouping within a release and geography needs no further shuffle.

    ``observations`` should be cheap to count.
    """
    return observations.repartition(
        estimate_num_tasks(observations), "acs_year", "geoid"
    )


def bundle_observations(observations: DataFrame) -> DataFrame:
    """Group each Arrow batch by ``BUNDLE_KEY``, collecting the other columns into lists.

    Rows are deduplicated within a batch, but a key may have any number of bundles. Unlike
    ``collect_list``, this never holds or sorts more than one batch.
    """
    keys = list(BUNDLE_KEY)
    value_columns = [name for name in observations.columns if name not in keys]

    def normalize_floats(values: pa.Array) -> pa.Array:
        """Normalize zero and NaN to one bit pattern each, matching Spark's grouping semantics."""
        if not pa.types.is_floating(values.type):
            return values
        return pc.if_else(pc.is_nan(values), float("nan"), pc.add(values, 0.0))

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table([*map(normalize_floats, batch.columns)], batch.schema.names)
            indexed = rows.append_column("_row", pa.array(np.arange(len(rows))))
            duplicate_groups = indexed.group_by(rows.column_names, use_threads=False)
            first_indexes = np.sort(
                duplicate_groups.aggregate([("_row", "min")])["_row_min"].to_numpy()
            )
            groups = rows.take(first_indexes).group_by(keys, use_threads=False)
            bundles = groups.aggregate([(name, "list") for name in value_columns])
            ordered = bundles.select(
                [*keys, *(f"{name}_list" for name in value_columns)]
            )
            yield from ordered.rename_columns([*keys, *value_columns]).to_batches()

    types = {field.name: field.dataType for field in observations.schema}
    array_types = {name: ArrayType(types[name]) for name in value_columns}
    return observations.mapInArrow(
        bundle_batches,
        schemas.schema(**{name: types[name] for name in keys}, **array_types),
    )


def unbundle_observations(bundles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode ``bundles``, partitioned by bundle key, into distinct rows and select ``columns``.

    Each key has as many rows as its survey table has variables. Each bundle is already
    deduplicated, so only the rows outside the key's largest bundle need to be compared.
    """
    value_columns = [
        field.name for field in bundles.schema if isinstance(field.dataType, ArrayType)
    ]
    keys = [name for name in bundles.columns if name not in value_columns]
    bundle = struct(
        size("variable").alias("size"), arrays_zip(*value_columns).alias("rows")
    )
    sorted_bundles = sort_array(collect_list(bundle), asc=False)["rows"]
    largest = col("parts")[0]
    others = flatten(F.slice("parts", 2, size("parts")))
    return (
        bundles.groupBy(*keys)
        .agg(sorted_bundles.alias("parts"))
        .select(*keys, inline_outer(concat(largest, array_except(others, largest))))
        .select(*columns)
    )


def shuffle_and_deduplicate(observations: DataFrame, tasks: int) -> DataFrame:
    """Deduplicate whole rows with one shuffle of bundles on an added ``GEOGRAPHY_HASH_COLUMN``."""
    bundles = (
        bundle_observations(observations)
        .withColumn(GEOGRAPHY_HASH_COLUMN, release_geography_hash())
        .repartition(tasks, GEOGRAPHY_HASH_COLUMN)
    )
    return unbundle_observations(
        bundles, [*observations.columns, GEOGRAPHY_HASH_COLUMN]
    )


def release_geography_hash() -> Column:
    """Return a hash of a row's release and geography."""
    return xxhash64("acs_year", "geoid")
