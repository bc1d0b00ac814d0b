"""Streaming queries over incoming extracts and observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, collect_set, count, lit, size, when
from pyspark.sql.streaming import DataStreamWriter

from rooftally import files, schemas
from rooftally.codes import COUNTY, TRACT
from rooftally.functions.periods import period_label
from rooftally.indicators.definitions import INDICATORS, MAP_INDICATORS
from rooftally.indicators.spec import belongs_to_indicators
from rooftally.ingest.csv_extracts import ExtractTables
from rooftally.operators.joins import join_null_safe, split_by_key_membership
from rooftally.operators.shuffles import estimate_num_tasks
from rooftally.plans.derive import (
    map_rows,
    select_with_recompute_units,
    summarize,
    unit,
)
from rooftally.plans.merge import merge_history
from rooftally.plans.publish import PublishedTables
from rooftally.plans.staging import filed_by_indicator
from rooftally.schemas import BOOLEAN, DOUBLE, INT, LONG, OBSERVATION_KEY, TEXT, TEXTS
from rooftally.sources.extracts import filter_observations
from rooftally.sources.keyed import KeyedTable
from rooftally.sources.tables import Tables
from rooftally.sources.versioned import VersionedTable
from rooftally.streaming.running import for_each_batch
from rooftally.workspace import checkpoint

# County-level tables required by at least one indicator.
REQUIRED_TABLES = sorted(
    {spec.table_id for spec in INDICATORS if COUNTY in spec.levels}
)

TRACT_VALUES_SCHEMA = schemas.schema(
    indicator=TEXT, geoid=TEXT, tract=TEXT, period=TEXT, value=DOUBLE
)
_COUNTY_RELEASE_KEY_SCHEMA = schemas.schema(
    acs_year=INT, state_fips=TEXT, county_fips=TEXT
)
READINESS_SCHEMA = schemas.schema(
    _COUNTY_RELEASE_KEY_SCHEMA, missing_tables=TEXTS, tracts=LONG, ready=BOOLEAN
)
_ARRIVALS_SCHEMA = schemas.schema(_COUNTY_RELEASE_KEY_SCHEMA, table_id=TEXT, tract=TEXT)
_SELECTED_OBSERVATIONS_SCHEMA = schemas.schema(
    schemas.OBSERVATIONS, indicator=TEXT, dim_1=TEXT, dim_2=TEXT, measure=INT, unit=LONG
)


def load_extracts(
    extract_files_df: DataFrame, target: ExtractTables
) -> DataStreamWriter:
    """Upsert incoming CSV extracts. Late files insert new keys but never overwrite a newer fetch."""
    return for_each_batch(extract_files_df, target.folder, target.load)


def refresh_continuously(
    observations_df: DataFrame,
    static_tables: Tables,
    target: PublishedTables,
    release: int,
) -> DataStreamWriter:
    """Publish the history immediately, then republish indicators with new rows in each micro-batch.

    Only the geographies affected by a batch are recomputed, from all observations received for them.
    Results are merged with the table versions pinned when the release's stream first started, never
    with the stream's own output, so sums that span batches leave no stale partial totals. All other
    published rows, including those of earlier releases, are unchanged.
    """
    target.require_area(None)
    stream_dir = f"{target.folder}/streams/{release}"
    versioned_table = VersionedTable(
        target.spark,
        f"{stream_dir}/received",
        _SELECTED_OBSERVATIONS_SCHEMA,
        ["indicator"],
    )
    received_table = KeyedTable(versioned_table, [*OBSERVATION_KEY, "indicator"])
    if unpublished := [
        indicator for indicator in INDICATORS if not target.has(indicator)
    ]:
        empty_df = summarize(
            received_table.read().limit(0), static_tables.state_names, unpublished
        )
        initial_history_df = merge_history(
            empty_df,
            static_tables.history,
            unpublished,
            tasks=estimate_num_tasks(static_tables.history),
        )
        with filed_by_indicator(
            initial_history_df.select(*schemas.INDICATOR_HISTORY.names)
        ) as staged_df:
            target.publish_each(lambda _: staged_df, unpublished)
    base_versions = _get_pinned_versions(target, f"{stream_dir}/base")
    in_period = col("period") == period_label(lit(release))

    def refresh_indicators(batch_df: DataFrame) -> None:
        changes_df = received_table.changes(checkpoint(batch_df.distinct()))
        changed_names = {
            row.indicator for row in changes_df.select("indicator").distinct().collect()
        }
        changed_indicators = [
            indicator for indicator in INDICATORS if indicator.name in changed_names
        ]
        if not changed_indicators:
            return
        changed_units_df = checkpoint(changes_df.select("unit").distinct())
        stored_df = received_table.read().filter(
            belongs_to_indicators(changed_indicators)
        )
        num_tasks = estimate_num_tasks(stored_df, changes_df)
        previous_df, _ = split_by_key_membership(stored_df, changed_units_df, ["unit"])
        combined_df = previous_df.union(changes_df.to(_SELECTED_OBSERVATIONS_SCHEMA))
        recomputed_df = summarize(
            combined_df, static_tables.state_names, changed_indicators, tasks=num_tasks
        )
        (base_df, _), (_, unchanged_df) = (
            split_by_key_membership(
                history_df.filter(in_period).withColumn("unit", unit()),
                changed_units_df,
                ["unit"],
            )
            for history_df in (
                target.history(changed_indicators, base_versions),
                target.history(changed_indicators),
            )
        )
        merged_df = merge_history(
            recomputed_df, base_df, changed_indicators, tasks=num_tasks
        )
        updated_df = merged_df.unionByName(unchanged_df, allowMissingColumns=True)
        target.replace_where(in_period, updated_df, changed_indicators)
        # Commit last, so a batch replayed after a crash is still detected as new.
        received_table.apply(changes_df)

    release_df = filter_observations(observations_df, releases=[release])
    selected_df = select_with_recompute_units(
        release_df, static_tables.catalog, static_tables.state_names
    )
    return for_each_batch(selected_df, stream_dir, refresh_indicators)


def append_tract_values(
    observations_df: DataFrame, history_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Append each tract map value once, skipping rows with an exact match in ``history_df``.

    History and previously appended rows are read only for the periods in each micro-batch, and only
    rows matching the batch's keys are shuffled.
    """
    column_mapping = {"geography": "tract", "measure_1": "value"}
    tract_history_df, tract_values_df = (
        df.withColumnsRenamed(column_mapping).select(*TRACT_VALUES_SCHEMA.names)
        for df in (
            history_df.filter(belongs_to_indicators(MAP_INDICATORS)),
            map_rows(observations_df),
        )
    )
    table = _get_tract_value_table(observations_df.sparkSession, output_dir)

    def append_new_values(batch_df: DataFrame) -> None:
        deduped_df = checkpoint(batch_df.distinct())
        periods = [
            row.period for row in deduped_df.select("period").distinct().collect()
        ]
        period_history_df = tract_history_df.filter(col("period").isin(periods))
        existing_df, _ = split_by_key_membership(
            period_history_df, deduped_df, ["indicator", "geoid", "period"]
        )
        table.upsert(
            join_null_safe(
                deduped_df, existing_df.distinct(), deduped_df.columns, "left_anti"
            )
        )

    return for_each_batch(tract_values_df, output_dir, append_new_values)


def read_tract_values(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows written by ``append_tract_values``."""
    return _get_tract_value_table(spark, output_dir).read()


def track_readiness(observations_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain readiness per county and release, including missing tables and the received tract count.

    Many observations share the same table or tract. Each micro-batch is partially deduplicated before
    the shuffle, which stateful deduplication would not do, and arrivals are persisted in a table.
    """
    spark = observations_df.sparkSession
    county_release_key = _COUNTY_RELEASE_KEY_SCHEMA.names
    versioned_table = VersionedTable(
        spark, f"{output_dir}/arrivals", _ARRIVALS_SCHEMA, ["acs_year"]
    )
    arrivals_table = KeyedTable(versioned_table, _ARRIVALS_SCHEMA.names)

    def update_readiness(batch_df: DataFrame) -> None:
        deduped_df = checkpoint(batch_df.distinct())
        arrivals_table.upsert(deduped_df)
        missing_tables = array_except(lit(REQUIRED_TABLES), collect_set("table_id"))
        status_df = (
            arrivals_table.look_up(deduped_df, county_release_key)
            .groupBy(*county_release_key)
            .agg(missing_tables.alias("missing_tables"), count("tract").alias("tracts"))
            .withColumn("ready", (size("missing_tables") == 0) & (col("tracts") > 0))
        )
        get_readiness_table(spark, output_dir).upsert(status_df)

    is_tract = col("geo_level") == TRACT
    arrivals_df = filter_observations(observations_df, levels=[COUNTY, TRACT]).select(
        *county_release_key,
        when(~is_tract, col("table_id")).alias("table_id"),
        when(is_tract, col("geoid")).alias("tract"),
    )
    return for_each_batch(arrivals_df, output_dir, update_readiness)


def get_readiness_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``track_readiness``."""
    versioned_table = VersionedTable(
        spark, f"{output_dir}/readiness", READINESS_SCHEMA, ["acs_year"]
    )
    return KeyedTable(versioned_table, _COUNTY_RELEASE_KEY_SCHEMA.names)


def _get_tract_value_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    partition_columns = ["indicator", "period"]
    versioned_table = VersionedTable(
        spark, f"{output_dir}/tract_values", TRACT_VALUES_SCHEMA, partition_columns
    )
    return KeyedTable(versioned_table, TRACT_VALUES_SCHEMA.names, max_versions=None)


def _get_pinned_versions(target: PublishedTables, marker_dir: str) -> dict[str, int]:
    """Return each table's version as of the first call, persisted as marker files in ``marker_dir``."""
    pinned_versions = dict(
        name.split(".") for name in files.list_names(target.spark, marker_dir)
    )
    for indicator in INDICATORS:
        if indicator.name not in pinned_versions:
            pinned_versions[indicator.name] = target.version(indicator)
            files.create_marker(
                target.spark,
                f"{marker_dir}/{indicator.name}.{pinned_versions[indicator.name]}",
            )
    return {name: int(version) for name, version in pinned_versions.items()}
