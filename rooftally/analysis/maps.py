"""Quantile classes and legend breaks for tract choropleth maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
)

from rooftally.codes import COUNTY, MEDIAN_GROSS_RENT, MEDIAN_HOME_VALUE, NATION, TRACT
from rooftally.functions.measures import safe_divide
from rooftally.operators.dedup import distinct_observations
from rooftally.operators.joins import join_skewed
from rooftally.operators.ranking import with_rank_counts
from rooftally.schemas import COUNTY_KEY, VARIABLE_KEY
from rooftally.sources.extracts import filter_observations
from rooftally.workspace import checkpoint

NUM_QUANTILES = 5


def classify_tracts(observations: DataFrame, release: int) -> DataFrame:
    """Assign each tract its exact home value and rent quintiles, within county and nationally."""
    medians = filter_observations(
        observations,
        releases=[release],
        levels=[COUNTY, TRACT],
        variables=[MEDIAN_HOME_VALUE, MEDIAN_GROSS_RENT],
    )
    medians = checkpoint(
        distinct_observations(medians, "geo_level", *COUNTY_KEY, "estimate")
    )
    county_keys = ["variable", *COUNTY_KEY]
    counties = (
        filter_observations(medians, levels=[COUNTY])
        .groupBy(*county_keys)
        .agg(F.max("estimate").alias("county_estimate"))
    )
    tracts = with_rank_counts(
        filter_observations(medians, levels=[TRACT]),
        "estimate",
        {"county": county_keys, "national": ["variable"]},
    )
    return join_skewed(tracts, counties, county_keys, "left", spread_by="geoid").select(
        "geoid",
        "variable",
        "estimate",
        *(
            _quantile_class(col(scope)).alias(f"{scope}_class")
            for scope in ("county", "national")
        ),
        safe_divide(col("estimate"), col("county_estimate")).alias("county_ratio"),
    )


def compute_legend_breaks(observations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate quintile breaks for each tract variable, per state and nationally.

    Uses mergeable quantile sketches with a relative rank error of at most ``1 / accuracy``.
    """
    tracts = filter_observations(observations, levels=[TRACT]).filter(
        col("estimate").isNotNull()
    )
    percentiles = [100 * step // NUM_QUANTILES for step in range(1, NUM_QUANTILES)]
    breaks = percentile_approx("estimate", [pct / 100 for pct in percentiles], accuracy)
    return (
        distinct_observations(tracts, "state_fips", "estimate")
        .withColumn("area", explode(array("state_fips", lit(NATION))))
        .groupBy(*VARIABLE_KEY, "area")
        .agg(
            count("*").alias("tracts"),
            *(breaks[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)),
        )
    )


def _quantile_class(rank_counts: Column) -> Column:
    return (floor(NUM_QUANTILES * rank_counts.below / rank_counts.total) + 1).cast(
        "int"
    )
