"""Streaming queries over the publisher's correction feed, which has duplicate and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from rooftally import schemas
from rooftally.functions.measures import zero_if_null, round_measure
from rooftally.ingest.corrections import CORRECTION_ORDER
from rooftally.operators.joins import filter_observations_by_keys
from rooftally.schemas import DATE, DOUBLE, INT, LONG, OBSERVATION_KEY, TEXT, TIMESTAMP
from rooftally.sources.extracts import filter_observations
from rooftally.sources.keyed import KeyedTable
from rooftally.sources.versioned import VersionedTable
from rooftally.streaming.running import for_each_batch, create_upsert_writer
from rooftally.workspace import checkpoint

_MICROS_PER_DAY = 24 * 60 * 60 * 10**6

_ESTIMATE_KEY_SCHEMA = schemas.schema(acs_year=INT, geoid=TEXT, variable=TEXT)
CURRENT_VALUES_SCHEMA = schemas.schema(
    _ESTIMATE_KEY_SCHEMA,
    correction_id=LONG,
    issued_at=TIMESTAMP,
    estimate=DOUBLE,
    moe=DOUBLE,
    revisions=LONG,
)
_ACTIVITY_KEY_SCHEMA = schemas.schema(day=DATE, state_fips=TEXT, table_id=TEXT)
ACTIVITY_SCHEMA = schemas.schema(
    _ACTIVITY_KEY_SCHEMA,
    corrections=LONG,
    geographies=LONG,
    withdrawals=LONG,
    late=LONG,
)
ALERTS_SCHEMA = schemas.schema(
    schemas.schema(correction_id=LONG),
    _ESTIMATE_KEY_SCHEMA,
    published=DOUBLE,
    published_moe=DOUBLE,
    corrected=DOUBLE,
    reason=TEXT,
)


def track_current_values(
    corrections_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Maintain the latest issued value and the revision count for each corrected estimate."""
    latest_df = (
        corrections_df.select(*OBSERVATION_KEY, *CORRECTION_ORDER, "estimate", "moe")
        .dropDuplicates()
        .groupBy("geoid", "variable", "acs_year")
        .agg(
            F.max(struct(*CORRECTION_ORDER, "estimate", "moe")).alias("latest"),
            count("*").alias("revisions"),
        )
        .select(*OBSERVATION_KEY, "latest.*", "revisions")
    )
    return create_upsert_writer(
        latest_df,
        output_dir,
        get_current_value_table(corrections_df.sparkSession, output_dir),
    )


def get_current_value_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``track_current_values``."""
    versioned_table = VersionedTable(
        spark, f"{output_dir}/current_values", CURRENT_VALUES_SCHEMA, ["acs_year"]
    )
    return KeyedTable(versioned_table, OBSERVATION_KEY)


def count_activity(corrections_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain correction counts by UTC issue date, state and table.

    Structured Streaming does not support exact distinct counts, so each correction is exploded into
    a correction event and a geography event, which are deduplicated before counting.
    """
    issued_micros = unix_micros("issued_at")
    received_micros = unix_micros("received_at")
    is_correction = col("is_correction")
    events_df = corrections_df.withColumn(
        "is_correction", explode(lit([True, False]))
    ).select(
        date_from_unix_date(floor(issued_micros / _MICROS_PER_DAY).cast("int")).alias(
            "day"
        ),
        "state_fips",
        "table_id",
        when(is_correction, col("correction_id")).alias("correction_id"),
        when(~is_correction, col("geoid")).alias("geoid"),
        (is_correction & col("estimate").isNull()).alias("is_withdrawal"),
        (is_correction & (received_micros - issued_micros > _MICROS_PER_DAY)).alias(
            "is_late"
        ),
    )
    counts_df = (
        events_df.dropDuplicates()
        .groupBy(*_ACTIVITY_KEY_SCHEMA.names)
        .agg(
            count("correction_id").alias("corrections"),
            count("geoid").alias("geographies"),
            count_if("is_withdrawal").alias("withdrawals"),
            count_if("is_late").alias("late"),
        )
    )
    return create_upsert_writer(
        counts_df,
        output_dir,
        get_activity_table(corrections_df.sparkSession, output_dir),
    )


def get_activity_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``count_activity``."""
    return KeyedTable(
        VersionedTable(spark, f"{output_dir}/activity", ACTIVITY_SCHEMA),
        _ACTIVITY_KEY_SCHEMA.names,
    )


def write_alerts(
    corrections_df: DataFrame, observations_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Write one alert per significant correction, using the output table as deduplication state.

    Each micro-batch reads only the observations for its own releases and survey tables.
    """
    table = get_alert_table(corrections_df.sparkSession, output_dir)

    def upsert_alerts(batch_df: DataFrame) -> None:
        deduped_df = checkpoint(batch_df.distinct())
        releases, table_ids = deduped_df.agg(
            collect_set("acs_year"), collect_set("table_id")
        ).first()
        table.upsert(
            find_alerts(
                deduped_df,
                filter_observations(
                    observations_df, releases=releases, tables=table_ids
                ),
            )
        )

    estimates_df = corrections_df.select(
        "correction_id", "table_id", *OBSERVATION_KEY, "estimate"
    )
    return for_each_batch(estimates_df, output_dir, upsert_alerts)


def find_alerts(corrections_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Return corrections that withdraw a published estimate or change it by more than its margin of error.

    For typical batch sizes, the observations are scanned without a shuffle.
    """
    published_df = filter_observations_by_keys(
        observations_df, corrections_df, "estimate", "moe"
    ).withColumnsRenamed({"estimate": "published", "moe": "published_moe"})
    corrected = col("corrected")
    exceeds_margin = round_measure(F.abs(corrected - col("published"))) > zero_if_null(
        col("published_moe")
    )
    reason = when(corrected.isNull(), "withdrawn").when(exceeds_margin, "beyond_margin")
    return (
        corrections_df.withColumnRenamed("estimate", "corrected")
        .join(published_df, list(OBSERVATION_KEY))
        .withColumn("reason", reason)
        .dropna(subset=["published", "reason"])
        .select(*ALERTS_SCHEMA.names)
    )


def get_alert_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``write_alerts``."""
    return KeyedTable(
        VersionedTable(spark, f"{output_dir}/alerts", ALERTS_SCHEMA), ["correction_id"]
    )
