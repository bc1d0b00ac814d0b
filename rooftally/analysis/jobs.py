"""Analysis jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.analysis import benchmarks, burden, home_values, maps, reshape, trends
from rooftally.codes import CURRENT_RELEASE, PERIOD_YEARS
from rooftally.sources.tables import Tables


def label_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to their release's labels and split the labels into dimensions."""
    tables = Tables(spark, data_dir)
    return reshape.with_label_parts(
        tables.observations, tables.catalog, CURRENT_RELEASE
    )


def fold_count_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each housing profile count and its matching percentage into one row."""
    return reshape.pivot_counts_and_percents(Tables(spark, data_dir).observations)


def code_set_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum variables by analyst-defined class, with null-skipping and null-propagating totals."""
    tables = Tables(spark, data_dir)
    return reshape.sum_by_class(tables.observations, tables.read("code_sets"))


def geography_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build geography display names, showing where normalization corrupts or merges names."""
    tables = Tables(spark, data_dir)
    return reshape.build_geography_display_names(
        tables.observations, tables.state_names
    )


def indicator_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build time series from the published history, with the change since the previous release."""
    return trends.compute_trends(Tables(spark, data_dir).history)


def release_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag significant changes between the last two non-overlapping five-year periods."""
    tables = Tables(spark, data_dir)
    baseline_release = CURRENT_RELEASE - PERIOD_YEARS
    return trends.compare_releases(
        tables.observations, tables.catalog, baseline_release, CURRENT_RELEASE
    )


def harmonize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link observations into continuous series across variable code and label changes."""
    tables = Tables(spark, data_dir)
    return trends.with_series_origin(tables.observations, tables.catalog)


def cost_burden_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most cost-burdened counties in each state, with their national rank."""
    return burden.rank_counties_by_burden(Tables(spark, data_dir).observations)


def burden_rate_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost burden rates and margins of error per county, tenure and income bracket."""
    tables = Tables(spark, data_dir)
    return burden.compute_burden_rates(tables.observations, tables.catalog)


def county_housing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide-format scorecard with one row per county and release."""
    return benchmarks.build_county_scorecards(Tables(spark, data_dir).observations)


def state_national_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up county counts to state and national totals with margins of error."""
    return benchmarks.roll_up_counties(Tables(spark, data_dir).observations)


def dashboard_rest_of_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each dashboard's county totals into its named places and the remainder."""
    tables = Tables(spark, data_dir)
    return benchmarks.split_counties_by_place(tables.observations, tables.dashboards)


def bracket_cumulative_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of homes by ascending value bracket."""
    tables = Tables(spark, data_dir)
    return home_values.compute_cumulative_shares(tables.observations, tables.catalog)


def pooled_median_home_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate larger areas' median home values from tract brackets, as medians are not additive."""
    return home_values.estimate_pooled_medians(Tables(spark, data_dir).observations)


def tract_map_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign county and national quintiles of home value and rent for the tract choropleths."""
    return maps.classify_tracts(Tables(spark, data_dir).observations, CURRENT_RELEASE)


def approx_map_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintile breaks for each tract map legend."""
    return maps.compute_legend_breaks(Tables(spark, data_dir).observations)
