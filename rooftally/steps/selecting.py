"""Row filters and column projections for indicators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rooftally import codes
from rooftally.functions.categories import classify
from rooftally.functions.text import contains_all
from rooftally.indicators import definitions
from rooftally.indicators.spec import Indicator
from rooftally.operators.joins import join_variables
from rooftally.plans.dashboards import assign_to_dashboards
from rooftally.plans.derive import map_rows, null_unlisted_brackets, select_observations
from rooftally.plans.staging import to_display_table
from rooftally.schemas import DIMENSIONS, OBSERVATION_KEY
from rooftally.sources.extracts import filter_observations
from rooftally.sources.tables import Tables


def filter_home_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the median home value variable."""
    return filter_observations(
        Tables(spark, data_dir).observations, variables=[codes.MEDIAN_HOME_VALUE]
    )


def filter_tenure_share_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the owned and rented housing share variables."""
    tenure_codes = definitions.HOUSING_BY_TENURE_TYPE.codes
    return filter_observations(
        Tables(spark, data_dir).observations, variables=tenure_codes
    )


def filter_poverty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations whose label mentions both poverty level and disability."""
    fragments = definitions.DISABILITY_BY_POVERTY.label_has
    return _filter_by_label(
        Tables(spark, data_dir), contains_all(col("label"), *fragments)
    )


def filter_building_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations whose label contains a construction period, excluding percentages."""
    spec = definitions.UNITS_BY_DECADE_BUILT
    condition = contains_all(col("label"), *spec.label_has, unless=spec.label_lacks)
    return _filter_by_label(Tables(spark, data_dir), condition)


def filter_places_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard's observations for places matching one of its name prefixes."""
    tables = Tables(spark, data_dir)
    places_df = filter_observations(tables.observations, levels=[codes.PLACE])
    return assign_to_dashboards(places_df, tables.dashboards)


def cost_burden_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost burden observations with their population category."""
    population = classify(col("variable"), codes.COST_BURDEN_SHARES).alias("population")
    burden_df = filter_observations(
        Tables(spark, data_dir).observations, variables=codes.COST_BURDEN_CODES
    )
    return burden_df.select(*OBSERVATION_KEY, "estimate", population)


def without_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations without the margin of error column, which no dashboard displays."""
    return Tables(spark, data_dir).observations.drop("moe")


def select_tract_map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive only the columns displayed on tract maps from the observations."""
    return map_rows(Tables(spark, data_dir).observations)


def select_published_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected observation's dimensions, with unlisted brackets set to null."""
    tables = Tables(spark, data_dir)
    selected_df = null_unlisted_brackets(
        select_observations(tables.observations, tables.catalog)
    )
    return selected_df.select(*OBSERVATION_KEY, "indicator", *DIMENSIONS)


def select_history_with_headers(
    spark: SparkSession,
    data_dir: str,
    indicator: Indicator = definitions.OWNER_VALUE_DISTRIBUTION,
) -> DataFrame:
    """Return an indicator's history with its display headers as column names."""
    return to_display_table(Tables(spark, data_dir).history, indicator)


def rows_per_figure(
    spark: SparkSession,
    data_dir: str,
    indicator: Indicator = definitions.INCOME_BY_TENURE,
) -> DataFrame:
    """Count the rows of a display table, grouped by its non-measure columns."""
    display_df = select_history_with_headers(spark, data_dir, indicator)
    group_columns = display_df.columns[: -len(indicator.measures)]
    return display_df.groupBy(*group_columns).agg(count("*").alias("Rows"))


def _filter_by_label(tables: Tables, condition: Column) -> DataFrame:
    joined_df = join_variables(tables.observations, tables.catalog.filter(condition))
    return joined_df.select(*OBSERVATION_KEY, "estimate", "label")
