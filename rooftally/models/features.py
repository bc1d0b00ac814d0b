"""Train/test split and feature vector assembly shared by the supervised models."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

TRAIN = "train"
TEST = "test"
_CLIP_DEVIATIONS = 4


def role(label: Column, unlabelled_role: str) -> Column:
    """Assign a fifth of the labelled tracts to ``test`` and the other labelled ones to ``train``.

    The split uses the digit sum of ``geoid``, so it is deterministic across runs.
    """
    digit_sum = expr(
        "aggregate(regexp_extract_all(geoid, '[0-9]', 0), 0, (total, digit) -> total + int(digit))"
    )
    return (
        when(label.isNull(), unlabelled_role)
        .when(digit_sum % 5 == 0, TEST)
        .otherwise(TRAIN)
    )


def with_features(df: DataFrame, input_cols: Mapping[str, Column]) -> DataFrame:
    """Add a ``features`` vector with a clipped z-score and a null indicator for each input.

    Means and standard deviations come from the training rows only. Clipping limits the effect of
    outliers such as misplaced decimal points, and missing inputs are imputed with the mean.
    """
    df = df.withColumns(dict(input_cols))
    stat_exprs = [f"array(avg({name}), stddev({name}))" for name in input_cols]
    train_stats = df.filter(col("role") == TRAIN).selectExpr(*stat_exprs).first()
    feature_exprs = []
    for name, (mean, stddev) in zip(input_cols, train_stats):
        z_score = f"coalesce(({name} - {mean!r}D) / {stddev!r}D, 0)" if stddev else "0D"
        clipped = f"least(greatest({z_score}, -{_CLIP_DEVIATIONS}), {_CLIP_DEVIATIONS})"
        feature_exprs += [clipped, f"double({name} IS NULL)"]
    return df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    )
