"""Steps that read, sort, merge and rewrite indicator history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not

from rooftally.codes import CURRENT_RELEASE
from rooftally.indicators.definitions import (
    INCOME_BY_TENURE,
    INDICATORS,
    MAP_INDICATORS,
)
from rooftally.indicators.spec import BATCH_DESC, PERIOD_DESC, Indicator, MergeStrategy
from rooftally.operators.dedup import max_row_per_key
from rooftally.operators.ranking import checkpoint_sorted_slices, with_row_numbers
from rooftally.operators.shuffles import estimate_num_tasks
from rooftally.plans.jobs import create_refresher
from rooftally.plans.merge import union_with_history, stored_rows
from rooftally.plans.ordering import in_dashboard_order
from rooftally.schemas import COMMON_LAYOUT, FIGURE_KEY
from rooftally.sources.extracts import get_release_range
from rooftally.sources.tables import Tables


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fourteen indicators' history as input to a refresh; empty if none exists yet."""
    return stored_rows(Tables(spark, data_dir).history)


def rank_history_by_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row positions for indicators sorted by ascending bracket."""
    indicators = [
        spec for spec in INDICATORS if any(key.brackets for key in spec.order)
    ]
    return _compute_row_positions(Tables(spark, data_dir), indicators)


def rank_history_by_period_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row positions for indicators sorted only by period; ties keep their stored order."""
    indicators = [
        spec for spec in INDICATORS if spec.order == (PERIOD_DESC, BATCH_DESC)
    ]
    return _compute_row_positions(Tables(spark, data_dir), indicators)


def rank_history_by_dashboard_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row positions for each indicator using its own ascending and descending sort keys."""
    return _compute_row_positions(Tables(spark, data_dir), INDICATORS)


def deduplicate_history_by_max_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the history row with the largest ``measure_1`` per figure key; ties go to the newest."""
    precedence = ["measure_1", "batch", bitwise_not("row_id")]
    return max_row_per_key(Tables(spark, data_dir).history, FIGURE_KEY, precedence)


def union_new_and_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge input: current release rows unioned with history in the common schema."""
    refresher = create_refresher(spark, data_dir)
    new_rows = refresher.derive([CURRENT_RELEASE])
    return union_with_history(new_rows, refresher.history()).select(
        *COMMON_LAYOUT, "is_stored"
    )


def merge_keeping_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge for indicators that keep both the stored and the revised value."""
    indicators = [spec for spec in INDICATORS if spec.merge is MergeStrategy.KEEP_BOTH]
    return previewed_rows(spark, data_dir, indicators)


def merge_keeping_max_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge for indicators that keep only the largest value per figure key."""
    indicators = [
        spec for spec in INDICATORS if spec.merge is MergeStrategy.KEEP_LARGEST
    ]
    return previewed_rows(spark, data_dir, indicators)


def previewed_rows(
    spark: SparkSession, data_dir: str, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Dry-run the yearly refresh and return all rows it would publish."""
    result = create_refresher(spark, data_dir, *indicators).refresh(CURRENT_RELEASE)
    return result.merged.select(*COMMON_LAYOUT)


def republish_one_indicator(
    spark: SparkSession, data_dir: str, indicator: Indicator = INCOME_BY_TENURE
) -> DataFrame:
    """Publish the history, refresh a single indicator, and return the rows of all tables."""
    refresher = create_refresher(spark, data_dir, indicator)
    refresher.target.publish(refresher.source.history)
    refresher.refresh(CURRENT_RELEASE, preview=False)
    return refresher.target.rows()


def rebuild_tract_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the two map tables with a five-release backfill, without merging history."""
    refresher = create_refresher(spark, data_dir, *MAP_INDICATORS)
    refresher.backfill(get_release_range(CURRENT_RELEASE), preview=False)
    return refresher.target.rows(MAP_INDICATORS)


def _compute_row_positions(
    tables: Tables, indicators: Sequence[Indicator]
) -> DataFrame:
    history_df = stored_rows(tables.history, indicators)
    sorted_df = in_dashboard_order(
        history_df, indicators, tasks=estimate_num_tasks(history_df)
    )
    numbered_df = with_row_numbers(checkpoint_sorted_slices(sorted_df), ["indicator"])
    return numbered_df.select("position", "row_id", "batch", *COMMON_LAYOUT)
