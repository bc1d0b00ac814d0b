"""Impute median rent for tracts where the publisher suppressed it."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, expr, lit, log, tanh, when

from rooftally import codes
from rooftally.codes import COUNTY, HOMES_BY_VALUE, TRACT
from rooftally.functions.measures import (
    estimate_of,
    positive_or_null,
    safe_divide,
    round_measure,
)
from rooftally.models.evaluation import Predictions, report_scores
from rooftally.models.features import TEST, TRAIN, role, with_features
from rooftally.models.profiles import PROFILE_VARIABLES
from rooftally.operators.dedup import aggregate_by_key
from rooftally.operators.joins import join_skewed
from rooftally.schemas import COUNTY_KEY
from rooftally.sources.extracts import filter_observations
from rooftally.workspace import checkpoint

logger = logging.getLogger(__name__)

# Representative home value for each value bracket, in dollars.
_BRACKET_VALUES = (
    35_000,
    75_000,
    125_000,
    175_000,
    245_000,
    390_000,
    700_000,
    1_300_000,
)
# Training rents with an absolute log residual this large are treated as data entry errors.
_OUTLIER_RESIDUAL_THRESHOLD = 1.0
# Fallback prediction when there is no training data and no county rent.
_NOMINAL_RENT = 1000.0


def impute_rents(observations: DataFrame, release: int) -> Predictions:
    """Return each tract's published rent, predicted rent and ``role``, plus the test set error.

    Log rent is regressed on the tract's home values and profile and on its county's value and rent.
    """
    geographies = checkpoint(_build_tract_features(observations, release))
    counties = (
        filter_observations(geographies, levels=[COUNTY])
        .groupBy(*COUNTY_KEY)
        .agg(
            F.max("rent").alias("county_rent"),
            F.max("price_level").alias("county_level"),
        )
    )
    tracts = filter_observations(geographies, levels=[TRACT]).withColumn(
        "role", role(col("rent"), "impute")
    )
    tracts = checkpoint(
        join_skewed(tracts, counties, COUNTY_KEY, "left", spread_by="geoid")
    )
    features = {
        "level": coalesce("price_level", log("home_value"), "county_level"),
        "median_gap": tanh(log("home_value") - col("price_level")),
        "county_level": col("county_level"),
        "county_log_rent": log("county_rent"),
        **{name: when(col(name) <= 100, col(name)) for name in PROFILE_VARIABLES},
    }
    predictions = _predict(
        with_features(tracts, features).withColumn("label", log("rent"))
    )
    result = predictions.select("geoid", "role", "rent", "predicted_rent")
    scores = result.filter(col("role") == TEST).agg(
        F.count("*").alias("test_tracts"),
        avg(F.abs(col("predicted_rent") - col("rent"))).alias("mean_absolute_error"),
    )
    return report_scores("Rent model", result, scores.first().asDict())


def _build_tract_features(observations: DataFrame, release: int) -> DataFrame:
    """Build one row of model inputs for each county and tract with at least one observation."""
    variables = [
        codes.MEDIAN_GROSS_RENT,
        codes.MEDIAN_HOME_VALUE,
        *HOMES_BY_VALUE,
        *PROFILE_VARIABLES.values(),
    ]
    geo_keys = ["geoid", "geo_level", "state_fips"]
    pivoted = (
        filter_observations(observations, releases=[release], levels=[COUNTY, TRACT])
        .groupBy(*geo_keys, "county_fips")
        .agg(*(estimate_of(code).alias(code) for code in variables))
    )
    merged = aggregate_by_key(
        pivoted,
        geo_keys,
        *(F.max(name).alias(name) for name in ["county_fips", *variables]),
    )
    return merged.select(
        *geo_keys,
        "county_fips",
        positive_or_null(col(codes.MEDIAN_GROSS_RENT)).alias("rent"),
        positive_or_null(col(codes.MEDIAN_HOME_VALUE)).alias("home_value"),
        _price_level().alias("price_level"),
        *(col(code).alias(name) for name, code in PROFILE_VARIABLES.items()),
    )


def _price_level() -> Column:
    """Compute mean log home value from bracket counts, which works even without a median."""
    counts = [f"greatest({code}, 0)" for code in HOMES_BY_VALUE]
    weighted = [
        f"{count} * ln({value})" for count, value in zip(counts, _BRACKET_VALUES)
    ]
    return safe_divide(expr(" + ".join(weighted)), expr(" + ".join(counts)))


def _predict(tracts: DataFrame) -> DataFrame:
    train_df = tracts.filter(col("role") == TRAIN)
    if train_df.isEmpty():
        logger.warning(
            "No tract has a rent to learn from; predicting the county's rent instead"
        )
        return tracts.withColumn(
            "predicted_rent", coalesce("county_rent", lit(_NOMINAL_RENT))
        )
    regression = LinearRegression(regParam=0.002, solver="normal")
    initial_predictions = regression.fit(train_df).transform(train_df)
    is_inlier = F.abs(col("label") - col("prediction")) < _OUTLIER_RESIDUAL_THRESHOLD
    weighted_df = initial_predictions.withColumn(
        "weight", when(is_inlier, 1.0).otherwise(0.001)
    )
    model = regression.setWeightCol("weight").fit(weighted_df.drop("prediction"))
    return model.transform(tracts).withColumn(
        "predicted_rent", round_measure(exp("prediction"))
    )
