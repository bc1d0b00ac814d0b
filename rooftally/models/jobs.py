"""Modelling jobs over the tables in ``data_dir``.

Model reports are written to ``folder``, which defaults to a new directory in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.codes import CURRENT_RELEASE
from rooftally.models.burden_risk import score_burden_risk
from rooftally.models.evaluation import Predictions
from rooftally.models.forecast import forecast_home_values
from rooftally.models.label_matching import suggest_predecessors
from rooftally.models.price_index import constant_quality_index
from rooftally.models.profiles import find_peers, cluster_tracts, tract_profiles
from rooftally.models.raking import rake_brackets, unconverged_table
from rooftally.models.rent import impute_rents
from rooftally.models.tree_fill import fill_from_totals
from rooftally.sources.tables import Tables
from rooftally.workspace import new_output_path


def label_tree_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing counts from their totals and subcategories, iterating to a fixed point."""
    tables = Tables(spark, data_dir)
    return fill_from_totals(tables.observations, tables.catalog)


def rake_tract_brackets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rake home counts by value bracket to match tract totals and the county distribution."""
    raking = rake_brackets(Tables(spark, data_dir).observations, CURRENT_RELEASE)
    unconverged_table(spark, folder or new_output_path(spark, "raking")).replace(
        raking.unconverged
    )
    return raking.units


def home_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a home value index per county and release from within-tract changes only."""
    return constant_quality_index(Tables(spark, data_dir).observations)


def peer_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tract's five nearest neighbours by housing profile in other counties."""
    return find_peers(
        tract_profiles(Tables(spark, data_dir).observations, CURRENT_RELEASE)
    )


def tract_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracts into six neighbourhood types and write the centroids to the shared folder."""
    profiles_df = tract_profiles(Tables(spark, data_dir).observations, CURRENT_RELEASE)
    return cluster_tracts(profiles_df, new_output_path(spark, "typology"))


def impute_suppressed_rent(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the median rent of every tract, to impute suppressed values."""
    predictions = impute_rents(Tables(spark, data_dir).observations, CURRENT_RELEASE)
    return _report_predictions(
        predictions, folder or new_output_path(spark, "rent-model")
    )


def home_value_forecast(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Forecast next release's median home value per geography, backtesting on the current one."""
    predictions = forecast_home_values(
        Tables(spark, data_dir).observations, CURRENT_RELEASE
    )
    return _report_predictions(
        predictions, folder or new_output_path(spark, "forecast")
    )


def rent_burden_risk(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict from earlier releases the risk that at least half a tract's renters are burdened."""
    predictions = score_burden_risk(
        Tables(spark, data_dir).observations, CURRENT_RELEASE
    )
    return _report_predictions(
        predictions, folder or new_output_path(spark, "risk-model")
    )


def match_drifted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each relabelled variable to its most likely predecessor, even if its code changed."""
    tables = Tables(spark, data_dir)
    return suggest_predecessors(tables.observations, tables.catalog)


def _report_predictions(predictions: Predictions, folder: str) -> DataFrame:
    predictions.store_scores(folder)
    return predictions.rows
