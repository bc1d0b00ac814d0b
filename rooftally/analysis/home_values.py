"""Home value distributions derived from the number of homes in each value bracket."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from rooftally import codes
from rooftally.codes import (
    HOMES_BY_VALUE,
    NATION,
    VALUE_BRACKET_LOWER_BOUNDS,
    VALUE_BRACKETS,
)
from rooftally.functions.categories import bracket_rank, bracket_or_null
from rooftally.functions.labels import segment
from rooftally.functions.measures import estimate_of, zero_if_null, safe_divide
from rooftally.functions.text import contains_all
from rooftally.operators.dedup import distinct_observations
from rooftally.operators.joins import join_variables
from rooftally.schemas import COUNTY_KEY, VARIABLE_KEY
from rooftally.sources.extracts import filter_observations


def compute_cumulative_shares(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the cumulative share of homes by ascending value bracket for each geography."""
    label = col("label")
    brackets = catalog.filter(
        contains_all(label, codes.VALUE_LABEL_FRAGMENT, unless=["Median", "Percent"])
    ).select(
        *VARIABLE_KEY,
        bracket_or_null(segment(label, 4), VALUE_BRACKETS).alias("bracket"),
        bracket_rank(segment(label, 4), VALUE_BRACKETS).alias("rank"),
    )
    counts = join_variables(
        filter_observations(observations, tables=[codes.HOUSING_PROFILE]), brackets
    )
    units = zero_if_null(col("estimate")).alias("units")

    window = Window.partitionBy("geoid", "acs_year").orderBy(
        asc_nulls_last("rank"), "variable"
    )
    cumulative_units = F.sum("units").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_units = F.sum("units").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return distinct_observations(counts, "bracket", "rank", units).select(
        "acs_year",
        "geoid",
        row_number().over(window).alias("position"),
        "variable",
        "bracket",
        "units",
        safe_divide(100 * cumulative_units, total_units).alias("cumulative_share"),
    )


def estimate_pooled_medians(observations: DataFrame) -> DataFrame:
    """Interpolate county, state and national median home values from tract bracket counts."""
    tracts = (
        filter_observations(
            observations, levels=[codes.TRACT], variables=HOMES_BY_VALUE
        )
        .filter(col("estimate") > 0)
        .groupBy("acs_year", *COUNTY_KEY, "geoid")
        .agg(*(estimate_of(code).alias(code) for code in HOMES_BY_VALUE))
    )
    areas = {
        "county": concat(*COUNTY_KEY),
        "state": col("state_fips"),
        "nation": lit(NATION),
    }
    area_by_level = map_from_arrays(lit(list(areas)), array(*areas.values()))
    pooled = (
        tracts.select("*", explode(area_by_level).alias("area_level", "area"))
        .groupBy("acs_year", "area_level", "area")
        .agg(*(zero_if_null(F.sum(code)).alias(code) for code in HOMES_BY_VALUE))
    )
    return (
        pooled.withColumn("homes", sum(col(code) for code in HOMES_BY_VALUE))
        .withColumn("median_value", _interpolate_value(col("homes") / 2))
        .drop(*HOMES_BY_VALUE)
    )


def _interpolate_value(target_rank: Column) -> Column:
    """Interpolate the home value at ``target_rank``, assuming uniformity within each bracket."""
    cumulative_count, candidates = lit(0.0), []
    for code, (lower, upper) in zip(
        HOMES_BY_VALUE, pairwise(VALUE_BRACKET_LOWER_BOUNDS)
    ):
        value = lower + (upper - lower) * safe_divide(
            target_rank - cumulative_count, col(code)
        )
        cumulative_count = cumulative_count + col(code)
        candidates.append(when(cumulative_count >= target_rank, value))
    # The top bracket is open-ended, so fall back to its lower bound.
    return coalesce(*candidates, lit(VALUE_BRACKET_LOWER_BOUNDS[-1]))
