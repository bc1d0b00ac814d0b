"""Upsert the publisher's corrections and build the version history of corrected estimates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from rooftally import schemas
from rooftally.operators.dedup import aggregate_by_key, max_row_per_key
from rooftally.operators.joins import (
    filter_observations_by_keys,
    split_by_key_membership,
)
from rooftally.operators.ranking import SLICE_COLUMN, checkpoint_sorted_slices
from rooftally.operators.shuffles import (
    OBSERVATIONS_PER_TASK,
    GEOGRAPHY_HASH_COLUMN,
    shuffle_and_deduplicate,
    release_geography_hash,
    estimate_num_tasks,
)
from rooftally.schemas import LONG, OBSERVATION_KEY, OBSERVATIONS, TEXT, TIMESTAMP
from rooftally.sources.versioned import VersionedTable

# Order corrections by the publisher's issue time, not by arrival time.
CORRECTION_ORDER = ("issued_at", "correction_id")
CORRECTED_SCHEMA = schemas.schema(
    OBSERVATIONS, correction_id=LONG, action=TEXT, issued_at=TIMESTAMP
)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each release, geography and variable."""
    return max_row_per_key(corrections, OBSERVATION_KEY, CORRECTION_ORDER)


def upsert_corrections(observations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest corrections into ``observations``, returning one row per key.

    ``action`` records whether the row was ``kept``, ``updated`` or ``inserted``. The result retains
    ``issued_at`` and can be passed back in as ``observations``, so batches of corrections can be
    applied idempotently and in any order.

    Only corrected keys are sorted to find their latest record; other rows are just deduplicated.
    Both paths share one shuffle of the observations, with the corrected keys co-partitioned.
    """
    num_partitions = estimate_num_tasks(
        observations, corrections, rows_per_task=OBSERVATIONS_PER_TASK
    )
    observations = shuffle_and_deduplicate(observations, num_partitions)
    if "action" not in observations.columns:
        observations = observations.withColumn("action", lit("kept"))
    correction_keys_df = corrections.withColumn(
        GEOGRAPHY_HASH_COLUMN, release_geography_hash()
    ).repartition(num_partitions, GEOGRAPHY_HASH_COLUMN)
    matched_df, unmatched_df = split_by_key_membership(
        observations,
        correction_keys_df,
        OBSERVATION_KEY,
        dealt_by=GEOGRAPHY_HASH_COLUMN,
    )
    candidates_df = matched_df.withColumn(
        "was_fetched", col("action") != "inserted"
    ).unionByName(
        corrections.withColumn("was_fetched", lit(False)), allowMissingColumns=True
    )
    value_cols = [name for name in OBSERVATIONS.names if name not in OBSERVATION_KEY]
    latest_df = aggregate_by_key(
        candidates_df,
        OBSERVATION_KEY,
        F.max(struct(*CORRECTION_ORDER, *value_cols)).alias("winner"),
        bool_or("was_fetched").alias("was_fetched"),
    ).select("*", "winner.*")
    action = (
        when(col("correction_id").isNull(), "kept")
        .when(col("was_fetched"), "updated")
        .otherwise("inserted")
    )
    corrected_df = latest_df.withColumn("action", action).select(
        *CORRECTED_SCHEMA.names
    )
    return corrected_df.unionByName(
        unmatched_df.drop(GEOGRAPHY_HASH_COLUMN), allowMissingColumns=True
    )


def get_corrected_table(spark: SparkSession, base_path: str) -> VersionedTable:
    """Return the table of corrected observations, partitioned by release."""
    return VersionedTable(
        spark, f"{base_path}/corrected_observations", CORRECTED_SCHEMA, ["acs_year"]
    )


def build_version_history(observations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each version of a corrected estimate with its validity interval (SCD Type 2).

    The number of corrections per estimate is unbounded, so each timeline is processed in sorted
    slices, which are then linked using ``_compute_slice_boundaries``.
    """
    key_cols = list(OBSERVATION_KEY)
    value = struct("estimate", "moe").alias("value")
    updates_df = corrections.select(
        *key_cols, value, col("issued_at").alias("valid_from"), "correction_id"
    )
    original_df = filter_observations_by_keys(
        observations, corrections, "estimate", "moe"
    )
    candidates_df = updates_df.unionByName(
        original_df.select(*key_cols, value), allowMissingColumns=True
    )
    timeline_df = max_row_per_key(
        candidates_df, [*key_cols, "valid_from"], ["correction_id"]
    )

    slice_window = Window.partitionBy(*key_cols, SLICE_COLUMN).orderBy("valid_from")
    # The change flag is null for the first row of a slice, as its previous row is outside the window.
    flagged_df = checkpoint_sorted_slices(
        timeline_df.orderBy(*key_cols, "valid_from")
    ).withColumn("changes", col("value") != lag("value").over(slice_window))
    version = col("versions_before") + row_number().over(slice_window)
    valid_to = coalesce(lead("valid_from").over(slice_window), col("next_change"))
    return (
        flagged_df.join(
            _compute_slice_boundaries(flagged_df), [*key_cols, SLICE_COLUMN]
        )
        .filter(coalesce("changes", "opens_with_change"))
        .select(
            *key_cols,
            version.cast("int").alias("version"),
            "value.*",
            "valid_from",
            valid_to.alias("valid_to"),
            "correction_id",
        )
    )


def _compute_slice_boundaries(flagged_df: DataFrame) -> DataFrame:
    """Compute boundary information for each estimate and slice.

    Returns whether the slice starts with a value change, the number of versions in earlier slices,
    and the timestamp of the first change in any later slice.
    """
    slice_stats_df = flagged_df.groupBy(*OBSERVATION_KEY, SLICE_COLUMN).agg(
        F.min(struct("valid_from", "value")).alias("first"),
        F.max(struct("valid_from", "value")).alias("last"),
        count_if("changes").alias("inner_changes"),
        F.min(when(col("changes"), col("valid_from"))).alias("first_inner_change"),
    )
    key_window = Window.partitionBy(*OBSERVATION_KEY).orderBy(SLICE_COLUMN)
    starts_with_change = col("opens_with_change")
    version_count = col("inner_changes") + starts_with_change.cast("int")
    first_change = when(starts_with_change, col("first.valid_from")).otherwise(
        col("first_inner_change")
    )
    return slice_stats_df.withColumn(
        "opens_with_change",
        ~col("first.value").eqNullSafe(lag("last.value").over(key_window)),
    ).select(
        *OBSERVATION_KEY,
        SLICE_COLUMN,
        starts_with_change,
        (F.sum(version_count).over(key_window) - version_count).alias(
            "versions_before"
        ),
        F.min(first_change)
        .over(key_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_change"),
    )
