"""Indicator jobs over the tables in ``data_dir``, for the current release.

Each run publishes to a new path in the shared folder and returns the data read back from it. To
keep one set of tables up to date, use ``Refresher`` or the command line.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rooftally.codes import COUNTY, CURRENT_RELEASE, HOUSING_PROFILE
from rooftally.functions.periods import period_label
from rooftally.indicators import definitions
from rooftally.indicators.spec import Indicator
from rooftally.ingest.channels import IngestResult
from rooftally.operators.joins import join_null_safe
from rooftally.plans.consolidate import consolidate
from rooftally.plans.corrected import change_set_table, indicator_changes
from rooftally.plans.dashboards import (
    DashboardTables,
    extract_for_dashboards,
    merge_dashboards,
    refresh_every_dashboard,
)
from rooftally.plans.derive import derive_by_geoid
from rooftally.plans.export import as_sheet_rows, export_csv
from rooftally.plans.publish import PublishedTables
from rooftally.plans.refresh import Refresher
from rooftally.sources.extracts import Area, filter_observations, get_release_range
from rooftally.sources.tables import Tables
from rooftally.sources.versioned import rebalance_by_partition
from rooftally.workspace import new_output_path


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the annual refresh: derive all fourteen indicators, merge into history and publish."""
    refresher = create_refresher(spark, data_dir)
    refresher.refresh(CURRENT_RELEASE, preview=False)
    return refresher.target.rows()


def refresh_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the annual refresh would add and drop per indicator, without writing."""
    return create_refresher(spark, data_dir).refresh(CURRENT_RELEASE).changes()


def refresh_one_county(
    spark: SparkSession, data_dir: str, state_fips: str = "17", county_fips: str = "113"
) -> DataFrame:
    """Refresh one planning office's county, named places and tracts, including their history."""
    refresher = create_refresher(spark, data_dir)
    area = Area.of_dashboards(refresher.source.dashboards, state_fips, county_fips)
    replace(refresher, area=area).refresh(CURRENT_RELEASE, preview=False)
    return refresher.target.rows()


def refresh_widened_area(
    spark: SparkSession, data_dir: str, state_fips: str = "17", county_fips: str = "113"
) -> DataFrame:
    """Run an office's last two annual refreshes, adding its last listed place in the second.

    ``carried_over`` flags the rows that the first refresh had already published.
    """
    refresher = create_refresher(spark, data_dir)
    area = Area.of_dashboards(refresher.source.dashboards, state_fips, county_fips)
    previous_area = replace(area, place_prefixes=area.place_prefixes[:-1])
    replace(refresher, area=previous_area).refresh(CURRENT_RELEASE - 1, preview=False)
    previous_rows = refresher.target.rows()
    replace(refresher, area=area, widen=True).refresh(CURRENT_RELEASE, preview=False)
    return _with_match_flag(refresher.target.rows(), previous_rows, "carried_over")


def refresh_release_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a stale history with each stored release in turn, and report what each one added."""
    return create_refresher(spark, data_dir).catch_up_by_release()


def refresh_from_deliveries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest a new release from raw extracts and API responses, then publish the tables.

    ``folder`` stores the loaded observations and both quarantine tables; see ``IngestResult``.
    """
    refresher = create_refresher(spark, data_dir)
    ingest = IngestResult(spark, folder or new_output_path(spark, "deliveries"))
    observations = ingest.load(
        refresher.source.read("extract_files"), refresher.source.responses
    )
    replace(refresher, observations=observations).catch_up(preview=False)
    return refresher.target.rows()


def consolidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the spreadsheet and central histories into one repaired set of published tables."""
    refresher = create_refresher(spark, data_dir)
    return consolidate(refresher.source, refresher.target, preview=False).rows()


def consolidate_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what consolidation would repair, drop and add per indicator, without writing."""
    refresher = create_refresher(spark, data_dir)
    return (
        consolidate(refresher.source, refresher.target).changes().drop("published_rows")
    )


def indicators_by_geoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every release's indicators by GEOID, since place names are not unique nationwide."""
    tables = Tables(spark, data_dir)
    return derive_by_geoid(tables.observations, tables.catalog, tables.state_names)


def backfill_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all indicators from the last five releases, removing all stale values."""
    refresher = create_refresher(spark, data_dir)
    refresher.backfill(get_release_range(CURRENT_RELEASE), preview=False)
    return refresher.target.rows()


def disability_by_poverty_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill poverty by disability from five releases, keeping one row per observation."""
    refresher = create_refresher(spark, data_dir, definitions.DISABILITY_BY_POVERTY)
    refresher.backfill(
        get_release_range(CURRENT_RELEASE), preview=False, keep_equal_rows=True
    )
    return _read_published_table(refresher.target, definitions.DISABILITY_BY_POVERTY)


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each local dashboard's county, places and tracts, using its own spreadsheets."""
    target = DashboardTables(spark, new_output_path(spark, "dashboards"))
    return refresh_every_dashboard(
        Tables(spark, data_dir), target, CURRENT_RELEASE, preview=False
    )


def dashboard_history_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboards' two previous releases in order, then preview the current release.

    ``published`` is true for rows already published and false for rows the release would add.
    """
    source = Tables(spark, data_dir)
    target = DashboardTables(spark, new_output_path(spark, "dashboards"))
    for release in get_release_range(CURRENT_RELEASE - 1, count=2):
        refresh_every_dashboard(source, target, release, preview=False)
    preview = refresh_every_dashboard(source, target, CURRENT_RELEASE)
    return _with_match_flag(preview, target.rows(), "published")


def dashboard_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each dashboard's refreshed tables as tabs for consumers still on spreadsheets."""
    tables = Tables(spark, data_dir)
    return as_sheet_rows(
        merge_dashboards(tables, CURRENT_RELEASE), tables.read("sheet_rows")
    )


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each dashboard's annual extract for its county, tracts and named places."""
    tables = Tables(spark, data_dir)
    rows = extract_for_dashboards(
        tables.observations, tables.dashboards, [CURRENT_RELEASE]
    )
    return rows.drop("acs_year", "state_fips", "county_fips")


def multi_vintage_extract(
    spark: SparkSession, data_dir: str, release: int = CURRENT_RELEASE
) -> DataFrame:
    """Extract county disability and housing tables for five releases, with a period column."""
    rows = filter_observations(
        Tables(spark, data_dir).observations,
        releases=get_release_range(release),
        tables=["S1811", HOUSING_PROFILE],
        levels=[COUNTY],
    )
    columns = ["table_id", "geoid", "geo_name", "variable", "estimate", "moe"]
    period = period_label(col("acs_year")).alias("period")
    return (
        rows.select("acs_year", *columns)
        .distinct()
        .select("acs_year", period, *columns)
    )


def export_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each indicator's history as CSV in dashboard order; return the rows with positions."""
    return export_csv(Tables(spark, data_dir).history, new_output_path(spark, "export"))


def refresh_corrected_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change set of rows that corrections remove and add, for incremental publishing."""
    tables = Tables(spark, data_dir)
    changes = indicator_changes(
        filter_observations(tables.observations, releases=[CURRENT_RELEASE]),
        filter_observations(tables.corrections, releases=[CURRENT_RELEASE]),
        tables.catalog,
        tables.state_names,
    )
    table = change_set_table(spark, new_output_path(spark, "changes"))
    table.replace(rebalance_by_partition(changes, table.partition_by))
    return table.read()


def income_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh owner and renter households by income bracket, as counts and percentages."""
    return _refresh_indicator(spark, data_dir, definitions.INCOME_BY_TENURE)


def income_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each county's median household income by age of householder."""
    return _refresh_indicator(spark, data_dir, definitions.INCOME_BY_AGE)


def disability_by_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each county's poverty status for people with and without a disability."""
    return _refresh_indicator(spark, data_dir, definitions.DISABILITY_BY_POVERTY)


def housing_by_tenure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the owner- and renter-occupied shares of housing units in each county and place."""
    return _refresh_indicator(spark, data_dir, definitions.HOUSING_BY_TENURE_TYPE)


def total_housing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the number of housing units in each county and place."""
    return _refresh_indicator(spark, data_dir, definitions.TOTAL_HOUSING_UNITS)


def median_home_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the median home value of each county and place."""
    return _refresh_indicator(spark, data_dir, definitions.MEDIAN_HOME_VALUE)


def median_home_value_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the tract-level table for the median home value map."""
    return _refresh_indicator(spark, data_dir, definitions.MEDIAN_HOME_VALUE_BY_TRACT)


def median_gross_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the median gross rent of each county and place."""
    return _refresh_indicator(spark, data_dir, definitions.MEDIAN_GROSS_RENT)


def median_gross_rent_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the tract-level table for the median gross rent map."""
    return _refresh_indicator(spark, data_dir, definitions.MEDIAN_GROSS_RENT_BY_TRACT)


def owner_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh owner-occupied unit counts and percentages by value bracket, per county and place."""
    return _refresh_indicator(spark, data_dir, definitions.OWNER_VALUE_DISTRIBUTION)


def renter_burden_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each county's renters who pay 30 percent or more of income, by income bracket."""
    return _refresh_indicator(spark, data_dir, definitions.RENTER_BURDEN_BY_INCOME)


def cost_burden_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the cost-burdened share of renters and owners, keeping the maximum on conflict."""
    return _refresh_indicator(spark, data_dir, definitions.COST_BURDEN_BY_TENURE)


def units_by_decade_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each county's housing units by decade built."""
    return _refresh_indicator(spark, data_dir, definitions.UNITS_BY_DECADE_BUILT)


def units_by_move_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each county's occupied housing units by the householder's move-in period."""
    return _refresh_indicator(spark, data_dir, definitions.UNITS_BY_MOVE_IN_PERIOD)


def create_refresher(
    spark: SparkSession, data_dir: str, *indicators: Indicator
) -> Refresher:
    """Create a refresher from ``data_dir`` to a new output folder. Defaults to all indicators."""
    target = PublishedTables(spark, new_output_path(spark, "indicators"))
    return Refresher(
        Tables(spark, data_dir), target, indicators or definitions.INDICATORS
    )


def _refresh_indicator(
    spark: SparkSession, data_dir: str, indicator: Indicator
) -> DataFrame:
    refresher = create_refresher(spark, data_dir, indicator)
    refresher.refresh(CURRENT_RELEASE, preview=False)
    return _read_published_table(refresher.target, indicator)


def _read_published_table(
    published: PublishedTables, indicator: Indicator
) -> DataFrame:
    return published.table(indicator).read().toDF(*indicator.plain_names)


def _with_match_flag(
    rows: DataFrame, distinct_rows: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for rows with a null-safe match in ``distinct_rows``."""
    flagged = distinct_rows.withColumn(flag_column, lit(True))
    return join_null_safe(rows, flagged, rows.columns, "left").fillna(
        False, [flag_column]
    )
