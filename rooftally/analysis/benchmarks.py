"""County benchmarks: scorecards, state and national rollups, and breakdowns by place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    when,
)

from rooftally import codes
from rooftally.analysis.burden import cost_burden_share
from rooftally.codes import COUNTY, NATION, PLACE
from rooftally.functions.measures import (
    estimate_of,
    zero_if_null,
    safe_divide,
    value_where,
)
from rooftally.operators.dedup import distinct_observations
from rooftally.plans.dashboards import assign_to_dashboards
from rooftally.schemas import VARIABLE_KEY
from rooftally.sources.extracts import filter_observations

COUNT_TABLES = ("B25001", "B25095", "B25106")
HOUSEHOLD_INCOME = "S2503_C01_013"
RENTER_INCOME = "S2503_C05_013"
DETAILED_GROSS_RENT = "B25064_001"


def build_county_scorecards(observations: DataFrame) -> DataFrame:
    """Return housing stock, tenure, value, rent, income and cost burden per county and release."""
    home_value = estimate_of(codes.MEDIAN_HOME_VALUE)
    income = estimate_of(HOUSEHOLD_INCOME)
    rent = coalesce(
        estimate_of(codes.MEDIAN_GROSS_RENT), estimate_of(DETAILED_GROSS_RENT)
    )
    metrics = {
        "total_units": estimate_of(codes.TOTAL_UNITS),
        "owner_share": estimate_of(codes.OWNER_SHARE),
        "home_value": home_value,
        "gross_rent": rent,
        "household_income": income,
        "renter_burden": cost_burden_share("Renters"),
        "mortgage_burden": cost_burden_share("Owners with a Mortgage"),
        "value_to_income": safe_divide(home_value, income),
        "rent_to_income": safe_divide(12 * rent, estimate_of(RENTER_INCOME)),
    }
    return (
        filter_observations(observations, levels=[COUNTY])
        .groupBy("acs_year", "geoid")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def roll_up_counties(observations: DataFrame) -> DataFrame:
    """Sum county counts by state and nationally, combining margins of error in quadrature."""
    estimate, moe = col("estimate"), col("moe")
    counties = filter_observations(observations, tables=COUNT_TABLES, levels=[COUNTY])
    sum_squared_moe = F.sum(when(estimate.isNotNull(), moe * moe))
    all_moes_present = bool_and(estimate.isNull() | moe.isNotNull())
    return (
        distinct_observations(counties, "state_fips", estimate, moe)
        .withColumn("area", explode(array("state_fips", lit(NATION))))
        .groupBy(*VARIABLE_KEY, "area")
        .agg(
            count("*").alias("counties"),
            count_if(estimate.isNull()).alias("missing"),
            zero_if_null(F.sum(estimate)).alias("total"),
            when(all_moes_present, sqrt(sum_squared_moe)).alias("total_moe"),
        )
    )


def split_counties_by_place(
    observations: DataFrame, dashboards: DataFrame
) -> DataFrame:
    """Split each dashboard's unit, owner and renter counts into named places and the remainder."""
    counts = filter_observations(
        observations,
        levels=[COUNTY, PLACE],
        variables=[codes.TOTAL_UNITS, codes.OWNERS, codes.RENTERS],
    )
    is_place = col("geo_level") == PLACE
    estimate = col("estimate")
    has_place_estimates = bool_and(~is_place | estimate.isNotNull())
    dashboard_counts = assign_to_dashboards(counts, dashboards)
    return (
        distinct_observations(dashboard_counts, "dashboard_id", "geo_level", estimate)
        .groupBy("dashboard_id", *VARIABLE_KEY)
        .agg(
            bool_or(~is_place).alias("has_county"),
            value_where(~is_place).alias("county_total"),
            count_if(is_place).alias("places"),
            when(
                has_place_estimates, zero_if_null(F.sum(when(is_place, estimate)))
            ).alias("places_total"),
        )
        .filter("has_county")
        .drop("has_county")
        .withColumn("rest", col("county_total") - col("places_total"))
        .withColumn(
            "places_share", safe_divide(100 * col("places_total"), col("county_total"))
        )
    )
