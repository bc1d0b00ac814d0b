"""Steps that read observations and enrich them from lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftally.analysis.reshape import build_code_class_lookup
from rooftally.codes import (
    COST_BURDEN_CODES,
    COST_BURDEN_SHARES,
    COUNTY,
    CURRENT_RELEASE,
    DATASETS,
    PLACE,
    TABLES_BY_LEVEL,
    TRACT,
)
from rooftally.functions.literals import is_one_of
from rooftally.functions.periods import period_label
from rooftally.operators.joins import join_variables
from rooftally.schemas import OBSERVATION_KEY, VARIABLE_KEY
from rooftally.sources.extracts import Area, filter_observations, get_release_range
from rooftally.sources.tables import Tables, create_code_sets_df


def read_county_observations(
    spark: SparkSession,
    data_dir: str,
    area: Area | None = None,
    release: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Read county observations, optionally filtered by ``area``, ``release`` or ``table``."""
    return _read_level_observations(
        Tables(spark, data_dir), COUNTY, area, release, table
    )


def read_place_observations(
    spark: SparkSession,
    data_dir: str,
    area: Area | None = None,
    release: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Read place observations, optionally filtered by ``area``, ``release`` or ``table``."""
    return _read_level_observations(
        Tables(spark, data_dir), PLACE, area, release, table
    )


def read_tract_observations(
    spark: SparkSession,
    data_dir: str,
    area: Area | None = None,
    release: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Read tract observations, optionally filtered by ``area``, ``release`` or ``table``."""
    return _read_level_observations(
        Tables(spark, data_dir), TRACT, area, release, table
    )


def read_county_and_place_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read county and place observations in a single scan, for the tables both levels share."""
    observations = Tables(spark, data_dir).observations
    return filter_observations(
        observations, levels=[COUNTY, PLACE], tables=TABLES_BY_LEVEL[PLACE]
    )


def read_recent_observations(
    spark: SparkSession, data_dir: str, release: int = CURRENT_RELEASE
) -> DataFrame:
    """Read the backfill input: the five releases up to ``release``, with a ``period`` column."""
    observations = filter_observations(
        Tables(spark, data_dir).observations, releases=get_release_range(release)
    )
    return observations.withColumn("period", period_label(col("acs_year")))


def read_catalog_entries(
    spark: SparkSession,
    data_dir: str,
    release: int = CURRENT_RELEASE,
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Read the variable codes and labels for ``release`` in the given ``datasets``."""
    catalog = filter_observations(Tables(spark, data_dir).catalog, releases=[release])
    return catalog.filter(is_one_of("dataset", datasets))


def read_labelled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join labels and concepts onto observations, keeping rows with unmatched codes."""
    tables = Tables(spark, data_dir)
    labelled = join_variables(tables.observations, tables.catalog, "left")
    return labelled.select(*OBSERVATION_KEY, "estimate", "label", "concept")


def burden_code_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching rows per release for each code in the built-in cost burden sets."""
    class_lookup = build_code_class_lookup(
        create_code_sets_df(spark, COST_BURDEN_SHARES)
    )
    observations = filter_observations(
        Tables(spark, data_dir).observations, variables=COST_BURDEN_CODES
    )
    match_counts = (
        observations.groupBy(*VARIABLE_KEY).count().join(class_lookup, "variable")
    )
    return match_counts.select(
        "label", *VARIABLE_KEY, col("count").alias("matched_rows")
    )


def _read_level_observations(
    tables: Tables,
    level: str,
    area: Area | None,
    release: int | None,
    table: str | None,
) -> DataFrame:
    return filter_observations(
        tables.observations,
        releases=[release] if release else None,
        tables=[table] if table else TABLES_BY_LEVEL[level],
        levels=[level],
        area=area,
    )
