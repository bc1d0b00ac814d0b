"""Model predictions and their evaluation metrics on held-out data."""

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rooftally import schemas
from rooftally.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

SCORES_SCHEMA = schemas.schema(score=schemas.TEXT, value=schemas.DOUBLE)


@dataclass(frozen=True)
class Predictions:
    """A model's output ``rows`` and held-out ``scores``; a score is None without test data."""

    rows: DataFrame
    scores: dict[str, float | None]

    def store_scores(self, output_dir: str) -> None:
        """Overwrite the ``score_table`` in ``output_dir`` with these scores."""
        spark = self.rows.sparkSession
        values = pa.array(self.scores.values(), pa.float64())
        arrow_table = pa.table({"score": list(self.scores), "value": values})
        score_table(spark, output_dir).replace(spark.createDataFrame(arrow_table))


def report_scores(
    model_name: str, df: DataFrame, scores: dict[str, float | None]
) -> Predictions:
    """Log a model's scores and return them with ``df`` as ``Predictions``."""
    logger.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name}={score}" for name, score in scores.items()),
    )
    return Predictions(df, scores)


def score_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned table that stores a model's held-out scores."""
    return VersionedTable(spark, f"{output_dir}/scores", SCORES_SCHEMA)
