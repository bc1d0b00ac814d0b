"""Predict the probability that at least half a tract's renters are cost-burdened next release."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    median,
    when,
)

from rooftally.analysis.burden import cost_burden_share
from rooftally.codes import COST_BURDEN_SHARES, TRACT
from rooftally.functions.literals import is_one_of
from rooftally.functions.measures import estimate_of, round_measure, value_where
from rooftally.models.evaluation import Predictions, report_scores
from rooftally.models.features import TEST, TRAIN, role, with_features
from rooftally.operators.dedup import aggregate_by_key
from rooftally.sources.extracts import filter_observations
from rooftally.workspace import checkpoint

logger = logging.getLogger(__name__)

BURDEN_THRESHOLD = 50


def score_burden_risk(observations: DataFrame, release: int) -> Predictions:
    """Return the label and risk of each tract in the year before ``release``, with test ROC AUC.

    Fits a logistic regression on each tract's burden history; ``release`` only supplies the label.
    """
    year = col("acs_year")
    is_input = is_one_of("variable", COST_BURDEN_SHARES["Renters"])
    yearly_df = (
        filter_observations(observations, levels=[TRACT])
        # Any prior-year row shows that a tract existed; other years only need the two input codes.
        .filter((year <= release) & (is_input | (year == release - 1)))
        .groupBy("geoid", "acs_year")
        .agg(
            cost_burden_share("Renters").alias("share"),
            estimate_of(COST_BURDEN_SHARES["Renters"][-1]).alias("severe_share"),
        )
    )
    past_share, past_severe_share = (
        when((year < release) & col(name).between(0, 100), col(name))
        for name in ("share", "severe_share")
    )
    feature_aggs = {
        "usual": median(past_share),
        "average": avg(past_share),
        "latest": max_by(past_share, when(past_share.isNotNull(), year)),
        "severe": median(past_severe_share),
    }
    tracts_df = checkpoint(
        aggregate_by_key(
            yearly_df,
            ["geoid"],
            bool_or(year == release - 1).alias("is_current"),
            (
                round_measure(value_where(year == release, "share")) >= BURDEN_THRESHOLD
            ).alias("burdened"),
            *(agg_expr.alias(name) for name, agg_expr in feature_aggs.items()),
        )
        .filter("is_current")
        .withColumn("role", role(col("burdened"), "score"))
        .withColumn("label", col("burdened").cast("double"))
    )
    scored_df = _score(
        with_features(tracts_df, {name: col(name) for name in feature_aggs})
    )
    test_df = scored_df.filter(col("role") == TEST)
    num_tracts, num_burdened = _count_labels(test_df)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(test_df) if 0 < num_burdened < num_tracts else None
    metrics = {"test_tracts": num_tracts, "area_under_roc": auc}
    return report_scores(
        "Burden risk model",
        scored_df.select("geoid", "role", "burdened", "risk"),
        metrics,
    )


def _count_labels(tracts_df: DataFrame) -> tuple[int, int]:
    """Return the total number of tracts and the number labelled as burdened."""
    return tuple(tracts_df.agg(count("*"), count_if("burdened")).first())


def _score(tracts_df: DataFrame) -> DataFrame:
    train_df = tracts_df.filter(col("role") == TRAIN)
    num_tracts, num_burdened = _count_labels(train_df)
    if num_burdened in (0, num_tracts):
        logger.warning(
            "The training tracts lack one outcome; giving all tracts the same risk"
        )
        return tracts_df.withColumn("risk", lit((num_burdened + 1) / (num_tracts + 2)))
    model = LogisticRegression(regParam=0.001, tol=1e-3).fit(train_df)
    return model.transform(tracts_df).withColumn(
        "risk", F.round(vector_to_array("probability")[1], 8)
    )
