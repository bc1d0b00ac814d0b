"""Rate the reliability of displayed figures using the margins of error that dashboards omit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rooftally.functions.measures import safe_divide
from rooftally.operators.dedup import distinct_observations
from rooftally.plans.derive import select_observations

# Z-score for the 90 percent confidence level at which margins of error are published.
STANDARD_ERRORS_PER_MARGIN = 1.645
# A common rule of thumb: an estimate is unreliable if its relative standard error exceeds this.
UNRELIABLE_THRESHOLD = 0.4


def rate_reliability(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count total and unreliable estimates per release, indicator and geography.

    ``unrated`` estimates lack a margin of error or a positive value, so have no relative error.
    """
    relative_error = safe_divide(
        col("moe") / STANDARD_ERRORS_PER_MARGIN, col("estimate")
    ).alias("error")
    return (
        distinct_observations(
            select_observations(observations, catalog), "indicator", relative_error
        )
        .groupBy("acs_year", "indicator", "geoid")
        .agg(
            count("*").alias("estimates"),
            count_if(col("error").isNull()).alias("unrated"),
            count_if(col("error") > UNRELIABLE_THRESHOLD).alias("unreliable"),
            F.max("error").alias("worst_relative_error"),
        )
    )
