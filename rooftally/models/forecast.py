"""Forecast each geography's median home value one release ahead."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exp,
    explode,
    get,
    lag,
    lit,
    log,
    percentile_approx,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rooftally.codes import MEDIAN_HOME_VALUE
from rooftally.functions.measures import zero_if_null, safe_divide, round_measure
from rooftally.models.evaluation import Predictions, report_scores
from rooftally.operators.dedup import distinct_observations
from rooftally.operators.joins import join_skewed
from rooftally.sources.extracts import filter_observations
from rooftally.workspace import checkpoint

# Forecasts use the median projection of this many recent values, to be robust to a single typo.
RECENT_VALUES = 3
# Growth is shrunk towards the state rate, weighted as this many years of the geography's own data.
_STATE_YEARS = 3
# Absolute log changes of at least this size are outliers and are excluded from growth estimates.
_OUTLIER_CHANGE_THRESHOLD = 1.0


def forecast_home_values(observations: DataFrame, release: int) -> Predictions:
    """Forecast home values for the release after ``release`` and backtest on ``release``.

    Scores are the median absolute percentage errors of the backtest and a last-value baseline.
    """
    values_df = filter_observations(observations, variables=[MEDIAN_HOME_VALUE]).filter(
        "estimate > 0"
    )
    values_df = distinct_observations(values_df, "state_fips", "estimate")
    actual_col = f"actual_{release}"
    backtest_col = f"backtest_{release}"
    is_backtest = col("target") == release
    result_df = checkpoint(
        _predict(values_df, [release, release + 1])
        .groupBy("geoid")
        .agg(
            F.max(when(is_backtest, col("last.estimate"))).alias("last_value"),
            F.max(when(col("last.acs_year") == release, col("last.estimate"))).alias(
                actual_col
            ),
            F.max(when(is_backtest, col("prediction"))).alias(backtest_col),
            F.max(when(~is_backtest, col("prediction"))).alias(
                f"forecast_{release + 1}"
            ),
        )
        .dropna(subset=[backtest_col])
    )
    prediction_cols = {
        "backtest_percent_error": backtest_col,
        "last_value_percent_error": "last_value",
    }
    error_aggs = (
        percentile_approx(
            100 * F.abs(col(prediction_col) / col(actual_col) - 1), 0.5
        ).alias(metric)
        for metric, prediction_col in prediction_cols.items()
    )
    return report_scores(
        "Home value forecast", result_df, result_df.agg(*error_aggs).first().asDict()
    )


def _predict(values_df: DataFrame, target_releases: list[int]) -> DataFrame:
    """Return a ``prediction`` per geography and ``target`` release, using only earlier releases."""
    geo_window = Window.partitionBy("geoid").orderBy("acs_year")
    log_change = log(col("estimate") / lag("estimate").over(geo_window))
    years_elapsed = col("acs_year") - lag("acs_year").over(geo_window)
    is_inlier = F.abs("change") < _OUTLIER_CHANGE_THRESHOLD
    newest_first = sort_array(collect_list(struct("acs_year", "estimate")), asc=False)
    series_df = checkpoint(
        values_df.withColumns({"change": log_change, "years": years_elapsed})
        .withColumn("target", explode(lit(target_releases)))
        .filter(col("acs_year") < col("target"))
        .groupBy("geoid", "target")
        .agg(
            F.max("state_fips").alias("state_fips"),
            F.slice(newest_first, 1, RECENT_VALUES).alias("recent"),
            zero_if_null(F.sum(when(is_inlier, col("change")))).alias("change"),
            zero_if_null(F.sum(when(is_inlier, col("years")))).alias("years"),
        )
    )
    state_growth_df = series_df.groupBy("target", "state_fips").agg(
        zero_if_null(safe_divide(F.sum("change"), F.sum("years"))).alias("state_growth")
    )
    growth = (col("change") + _STATE_YEARS * col("state_growth")) / (
        col("years") + _STATE_YEARS
    )
    projections = transform(
        "recent",
        lambda value: value.estimate * exp(growth * (col("target") - value.acs_year)),
    )
    eligible_df = series_df.filter(size("recent") == RECENT_VALUES)
    return join_skewed(
        eligible_df, state_growth_df, ["target", "state_fips"], spread_by="geoid"
    ).select(
        "geoid",
        "target",
        get("recent", 0).alias("last"),
        round_measure(get(sort_array(projections), RECENT_VALUES // 2)).alias(
            "prediction"
        ),
    )
