"""Data quality reports over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.codes import CURRENT_RELEASE
from rooftally.plans.derive import derive_indicators
from rooftally.quality import (
    catalog,
    coverage,
    dashboards,
    history,
    outliers,
    reliability,
    sums,
)
from rooftally.schemas import COMMON_LAYOUT
from rooftally.sources.extracts import filter_observations
from rooftally.sources.tables import Tables
from rooftally.workspace import checkpoint


def variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every variable, and find fetched codes without a label and labels never fetched."""
    tables = Tables(spark, data_dir)
    return catalog.profile_variables(tables.observations, tables.catalog)


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog changes that could break indicator text matching, with affected row counts."""
    tables = Tables(spark, data_dir)
    return catalog.report_drift(tables.observations, tables.catalog)


def indicator_selection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each indicator's codes and label filters select valid rows in each release."""
    tables = Tables(spark, data_dir)
    return catalog.check_selections(tables.observations, tables.catalog)


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and incomplete fetches that need to be retried."""
    tables = Tables(spark, data_dir)
    return coverage.find_incomplete_fetches(tables.observations, tables.catalog)


def approx_geography_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the number of geographies with data over a cube of release, table and state."""
    return coverage.count_geographies(Tables(spark, data_dir).observations)


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five geographies per state and level for manual review before publishing."""
    current = filter_observations(
        Tables(spark, data_dir).observations, releases=[CURRENT_RELEASE]
    )
    return coverage.sample_geographies(current)


def label_tree_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals that do not equal the sum of their subcategories in the label hierarchy."""
    tables = Tables(spark, data_dir)
    return sums.find_mismatched_totals(tables.observations, tables.catalog)


def distribution_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distributions that do not sum to 100, which dashboards hide by showing gaps as 0."""
    tables = Tables(spark, data_dir)
    return sums.find_invalid_distributions(tables.observations, tables.catalog)


def tract_county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that tract counts sum to county totals, so that maps and headline figures agree."""
    tables = Tables(spark, data_dir)
    return sums.reconcile_tracts(tables.observations, tables.catalog)


def history_resolve_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate history to one row per figure, showing where reruns left conflicting values."""
    return history.resolve_revisions(Tables(spark, data_dir).history)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of releases missing from each published series, to plan backfills."""
    return history.find_gaps(Tables(spark, data_dir).history, CURRENT_RELEASE)


def history_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every published figure with values recomputed from the stored observations."""
    tables = Tables(spark, data_dir)
    derived = derive_indicators(tables.observations, tables.catalog, tables.state_names)
    return history.audit_history(
        tables.history, checkpoint(derived.select(*COMMON_LAYOUT))
    )


def estimate_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find estimates that change implausibly between consecutive releases."""
    return outliers.find_outlier_changes(Tables(spark, data_dir).observations)


def indicator_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which charts use estimates too noisy to show without a warning."""
    tables = Tables(spark, data_dir)
    return reliability.rate_reliability(tables.observations, tables.catalog)


def dashboard_scope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dashboard's scope, since a mistyped county or place silently yields no rows."""
    tables = Tables(spark, data_dir)
    return dashboards.check_scopes(
        tables.observations, tables.dashboards, CURRENT_RELEASE
    )


def sheet_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile spreadsheet history with the central history before the sheets are retired."""
    tables = Tables(spark, data_dir)
    return dashboards.audit_sheets(tables.read("sheet_rows"), tables.history)
