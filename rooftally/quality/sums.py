"""Reconciliation checks: subcategories sum to totals, brackets to 100, and tracts to counties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from rooftally import codes
from rooftally.codes import COUNTY, HOUSING_PROFILE, TRACT
from rooftally.functions.labels import (
    is_additive,
    parent_path,
    extract_table_id,
    strip_colons,
)
from rooftally.functions.measures import lenient_sum, zero_if_null, value_where
from rooftally.functions.text import any_of, contains_all
from rooftally.operators.dedup import distinct_observations
from rooftally.operators.joins import join_variables
from rooftally.schemas import COUNTY_KEY, VARIABLE_KEY
from rooftally.sources.extracts import filter_observations

# Counts are published as integers, so values within this tolerance are treated as equal.
COUNT_TOLERANCE = 0.5
TABLES_WITH_TOTALS = (HOUSING_PROFILE, "B25095", "B25106")
DISTRIBUTION_FRAGMENTS = {
    "S2503": codes.INCOME_LABEL_FRAGMENT,
    HOUSING_PROFILE: codes.VALUE_LABEL_FRAGMENT,
}


def find_mismatched_totals(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return totals that differ from the sum of their subcategories.

    Totals with a missing or null subcategory are skipped.
    """
    nodes = catalog.filter(is_additive(col("label"))).select(
        *VARIABLE_KEY,
        extract_table_id(col("variable")).alias("table_id"),
        strip_colons(col("label")).alias("path"),
    )
    totals = nodes.withColumnsRenamed({"variable": "total", "path": "parent"})
    edges = (
        nodes.withColumn("parent", parent_path(col("path")))
        .join(totals, ["acs_year", "table_id", "parent"])
        .withColumn(
            "children", count("*").over(Window.partitionBy("acs_year", "total"))
        )
    )
    total_lookup = edges.select(
        "acs_year",
        explode(array("variable", "total")).alias("variable"),
        "total",
        "children",
    ).distinct()

    joined = join_variables(
        filter_observations(observations, tables=TABLES_WITH_TOTALS), total_lookup
    )
    is_total = col("variable") == col("total")
    child_estimate = when(~is_total, col("estimate"))
    return (
        distinct_observations(joined, "estimate", "total", "children")
        .groupBy("acs_year", "geoid", "total", "children")
        .agg(
            value_where(is_total).alias("estimate"),
            count(child_estimate).alias("known_children"),
            F.sum(child_estimate).alias("children_sum"),
        )
        .filter(col("known_children") == col("children"))
        .withColumnRenamed("total", "variable")
        .select("acs_year", "geoid", "variable", "estimate", "children", "children_sum")
        .withColumn("difference", col("estimate") - col("children_sum"))
        .filter(F.abs("difference") > COUNT_TOLERANCE)
    )


def find_invalid_distributions(
    observations: DataFrame, catalog: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Return income and home value distributions that do not sum to 100% within ``tolerance``."""
    label = col("label")
    is_bracket = contains_all(label, "Percent", unless=["Median"]) & any_of(
        (extract_table_id(col("variable")) == table_id) & label.contains(fragment)
        for table_id, fragment in DISTRIBUTION_FRAGMENTS.items()
    )
    brackets = catalog.filter(is_bracket).withColumn("distribution", parent_path(label))
    shares = join_variables(
        filter_observations(observations, tables=list(DISTRIBUTION_FRAGMENTS)), brackets
    )
    return (
        distinct_observations(shares, "distribution", "estimate")
        .groupBy("acs_year", "geoid", "distribution")
        .agg(
            count("*").alias("brackets"),
            count_if(col("estimate").isNull()).alias("null_brackets"),
            lenient_sum(col("estimate")).alias("total"),
        )
        .filter(~col("total").between(100 - tolerance, 100 + tolerance))
    )


def reconcile_tracts(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each county's housing counts with the sums over its tracts and assign a status."""
    counts = join_variables(
        filter_observations(
            observations, tables=[HOUSING_PROFILE], levels=[COUNTY, TRACT]
        ),
        catalog.filter(is_additive(col("label"))),
        "left_semi",
    )
    is_tract = col("is_tract")
    estimate = col("estimate")
    status = (
        when(col("county_estimate").isNull(), "no_county")
        .when(col("tracts") == 0, "no_tracts")
        .when(F.abs("difference") <= COUNT_TOLERANCE, "ok")
        .when(col("null_tracts") > 0, "incomplete")
        .otherwise("mismatch")
    )
    tract_flag = (col("geo_level") == TRACT).alias("is_tract")
    return (
        distinct_observations(counts, *COUNTY_KEY, tract_flag, estimate)
        .groupBy("acs_year", *COUNTY_KEY, "variable")
        .agg(
            value_where(~is_tract).alias("county_estimate"),
            count_if(is_tract).alias("tracts"),
            count_if(is_tract & estimate.isNull()).alias("null_tracts"),
            zero_if_null(F.sum(when(is_tract, estimate))).alias("tract_sum"),
        )
        .withColumn("difference", col("county_estimate") - col("tract_sum"))
        .withColumn("status", status)
    )
