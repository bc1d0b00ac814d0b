"""Compute the indicator rows changed by a batch of corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, lit, when

from rooftally import schemas
from rooftally.ingest.corrections import get_latest_corrections
from rooftally.operators.joins import BROADCAST_HASHES, broadcast_if_few
from rooftally.plans.derive import select_with_recompute_units, summarize
from rooftally.schemas import COMMON_LAYOUT, OBSERVATION_KEY, OBSERVATIONS
from rooftally.sources.versioned import VersionedTable
from rooftally.workspace import checkpoint

CHANGE_SET_SCHEMA = schemas.schema(
    schemas.schema(change=schemas.TEXT, indicator=schemas.TEXT),
    schemas.INDICATOR_VALUES,
)


def indicator_changes(
    observations: DataFrame,
    corrections: DataFrame,
    catalog: DataFrame,
    state_names: DataFrame,
) -> DataFrame:
    """Return the indicator rows ``removed`` or ``added`` by applying the corrections.

    Rows are only aggregated or deduplicated within one indicator and display geography, so only
    the affected combinations are recomputed, once before and once after the corrections.
    """
    join_keys = [*OBSERVATION_KEY, "indicator"]
    published = select_with_recompute_units(observations, catalog, state_names)
    latest_corrections = get_latest_corrections(corrections).select(*OBSERVATIONS.names)
    corrected = checkpoint(
        select_with_recompute_units(latest_corrections, catalog, state_names)
    )
    corrected_keys = broadcast_if_few(
        corrected.select(*join_keys, lit(True).alias("is_replaced"))
    )

    # A correction that renames a geography affects both the old name and the new one.
    replaced = published.join(corrected_keys, join_keys, "left_semi")
    affected_units = checkpoint(
        corrected.select("unit").union(replaced.select("unit")).distinct()
    )

    change_types = when(col("is_replaced"), lit(["removed"])).otherwise(
        lit(["removed", "added"])
    )
    before_and_after = (
        published.join(
            broadcast_if_few(affected_units, BROADCAST_HASHES), "unit", "left_semi"
        )
        .join(corrected_keys, join_keys, "left")
        .select(*corrected.columns, explode(change_types).alias("change"))
        .union(corrected.withColumn("change", lit("added")))
    )
    is_added = col("change") == "added"
    return (
        summarize(before_and_after, state_names, scope=["change"])
        .groupBy(*COMMON_LAYOUT)
        .agg(bool_or(~is_added).alias("before"), bool_or(is_added).alias("after"))
        .filter(col("before") != col("after"))
        .withColumn("change", when(col("after"), "added").otherwise("removed"))
        .select(*CHANGE_SET_SCHEMA.names)
    )


def change_set_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the change set table, partitioned by indicator."""
    return VersionedTable(
        spark, f"{folder}/change_set", CHANGE_SET_SCHEMA, ["indicator"]
    )
