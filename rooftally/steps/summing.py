"""Deduplication and aggregation of estimates. Every step counts duplicate fetches only once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftally import codes
from rooftally.functions.categories import classify, if_else
from rooftally.functions.labels import is_percent, segment
from rooftally.functions.measures import lenient_sum, strict_sum
from rooftally.functions.periods import period_label
from rooftally.functions.text import contains_all
from rooftally.indicators.definitions import COST_BURDEN_BY_TENURE
from rooftally.operators.dedup import distinct_observations
from rooftally.operators.joins import join_variables
from rooftally.operators.shuffles import (
    OBSERVATIONS_PER_TASK,
    GEOGRAPHY_HASH_COLUMN,
    repartition_by_geography,
    shuffle_and_deduplicate,
    estimate_num_tasks,
)
from rooftally.schemas import VARIABLE_KEY
from rooftally.sources.extracts import filter_observations
from rooftally.sources.tables import Tables


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations from repeated fetches, treating nulls as equal."""
    observations_df = Tables(spark, data_dir).observations
    num_tasks = estimate_num_tasks(observations_df, rows_per_task=OBSERVATIONS_PER_TASK)
    return shuffle_and_deduplicate(observations_df, num_tasks).drop(
        GEOGRAPHY_HASH_COLUMN
    )


def sum_owned_homes_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum value bracket counts per release and geography, treating null counts as 0."""
    return _aggregate_owned_homes(Tables(spark, data_dir), lenient_sum(col("estimate")))


def sum_owned_homes_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum value bracket counts per release and geography, returning null if any count is null."""
    return _aggregate_owned_homes(Tables(spark, data_dir), strict_sum(col("estimate")))


def pivot_value_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts and percentages into one row per release, geography and value bracket label."""
    tables = Tables(spark, data_dir)
    label = col("label")
    is_bracket = contains_all(label, codes.VALUE_LABEL_FRAGMENT, unless=["Median"])
    brackets_df = tables.catalog.filter(is_bracket).select(
        *VARIABLE_KEY,
        segment(label, 4).alias("bracket"),
        is_percent(label).alias("is_percent")
    )
    joined_df = join_variables(
        filter_observations(tables.observations, tables=[codes.HOUSING_PROFILE]),
        brackets_df,
    )
    is_percentage = col("is_percent")
    estimate = col("estimate")
    return (
        distinct_observations(
            repartition_by_geography(joined_df), "bracket", is_percentage, estimate
        )
        .groupBy("acs_year", "geoid", "bracket")
        .agg(
            lenient_sum(if_else(is_percentage, None, estimate)).alias("units"),
            lenient_sum(if_else(is_percentage, estimate, None)).alias("percentage"),
        )
    )


def aggregate_burden_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cost burden shares by geography and the derived period and population columns."""
    burden_df = filter_observations(
        Tables(spark, data_dir).observations, variables=COST_BURDEN_BY_TENURE.codes
    )
    return (
        distinct_observations(burden_df, "estimate")
        .groupBy(
            "geoid",
            period_label(col("acs_year")).alias("period"),
            classify(col("variable"), codes.COST_BURDEN_SHARES).alias("population"),
        )
        .agg(strict_sum(col("estimate")).alias("percentage"))
    )


def _aggregate_owned_homes(tables: Tables, sum_expr: Column) -> DataFrame:
    brackets_df = filter_observations(
        tables.observations, variables=codes.HOMES_BY_VALUE
    )
    grouped = distinct_observations(brackets_df, "estimate").groupBy(
        "acs_year", "geoid"
    )
    return grouped.agg(sum_expr.alias("owned_homes"))
