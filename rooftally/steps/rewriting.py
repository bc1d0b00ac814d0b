"""Steps that apply individual name, label, code and period transformations to observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rooftally.codes import COST_BURDEN_SHARES, INCOME_BRACKETS
from rooftally.functions import categories, geography, labels, periods, text
from rooftally.indicators.definitions import COST_BURDEN_BY_TENURE
from rooftally.operators.joins import join_variables, with_state_names
from rooftally.schemas import OBSERVATION_KEY, VARIABLE_KEY
from rooftally.sources.tables import Tables


def flag_percent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag observations labelled as percentages; null if the label is missing."""
    return _with_label_columns(
        Tables(spark, data_dir), is_percent=labels.is_percent(col("label"))
    )


def split_counts_and_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split estimates into ``units`` and ``percentage``; both are null if the label is missing."""
    is_percent = col("is_percent")
    estimate = col("estimate")
    return flag_percent_labels(spark, data_dir).select(
        *OBSERVATION_KEY,
        categories.if_else(is_percent, None, estimate).alias("units"),
        categories.if_else(is_percent, estimate, None).alias("percentage"),
    )


def flag_percent_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag labels that start with any of the percent headings used across releases."""
    has_heading = text.starts_with_any(
        col("label"), ["Percent!!", "Percent Estimate!!"]
    )
    return _with_label_columns(Tables(spark, data_dir), has_percent_heading=has_heading)


def extract_label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label segments that hold dimensions; out-of-range segments are null."""
    segment_cols = {
        f"segment_{position}": labels.segment(col("label"), position)
        for position in labels.DIMENSION_SEGMENTS
    }
    return _with_label_columns(Tables(spark, data_dir), **segment_cols)


def hyphenate_label_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace only the first " to " in each label with a hyphen."""
    hyphenated = text.replace_first(col("label"), " to ", "-")
    return _with_label_columns(Tables(spark, data_dir), hyphenated=hyphenated)


def extract_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each label's fourth segment, removing its first colon to match bracket names."""
    category = text.remove_first(labels.segment(col("label"), 4), ":")
    return _with_label_columns(Tables(spark, data_dir), category=category)


def extract_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the short age band for observations broken down by age; null otherwise."""
    label = col("label")
    age_band = when(
        label.contains(" BY AGE"), labels.age_band(labels.segment(label, 4))
    )
    return _with_label_columns(Tables(spark, data_dir), age=age_band)


def rank_income_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each observation's income bracket and rank; both null if no known bracket matches."""
    bracket_label = labels.segment(col("label"), 5)
    return _with_label_columns(
        Tables(spark, data_dir),
        bracket=categories.bracket_or_null(bracket_label, INCOME_BRACKETS),
        bracket_rank=categories.bracket_rank(bracket_label, INCOME_BRACKETS),
    )


def flag_burden_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag observations whose variable code measures cost burden."""
    is_burden_code = categories.in_set(col("variable"), COST_BURDEN_BY_TENURE.codes)
    return _with_derived_columns(
        Tables(spark, data_dir).observations, is_burden_code=is_burden_code
    )


def derive_burden_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observation to its cost-burdened population; null for most variables."""
    population = categories.classify(col("variable"), COST_BURDEN_SHARES)
    return _with_derived_columns(
        Tables(spark, data_dir).observations, population=population
    )


def extract_base_geo_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip parent areas from each geography name, matching the tract names used on maps."""
    name = geography.tract_name(col("geo_name"))
    return _with_derived_columns(Tables(spark, data_dir).observations, own_name=name)


def derive_dashboard_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each geography name to the short display name that dashboards use for places."""
    tables = Tables(spark, data_dir)
    name = geography.dashboard_name(
        col("geo_name"), col("state_name"), col("state_abbr")
    )
    return _with_derived_columns(
        with_state_names(tables.observations, tables.state_names), geography=name
    )


def derive_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the five-year period label for each observation."""
    period = periods.period_label(col("acs_year"))
    return _with_derived_columns(Tables(spark, data_dir).observations, period=period)


def parse_extract_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each extract file's ``year_text`` as a numeric release; null if it is not a year."""
    release = periods.parse_release(col("year_text")).alias("acs_year")
    return (
        Tables(spark, data_dir)
        .read("extract_files")
        .select("file_id", "year_text", release)
    )


def _with_label_columns(tables: Tables, **columns: Column) -> DataFrame:
    """Compute ``columns`` once per catalog entry, then left-join them onto the observations."""
    parsed_catalog = tables.catalog.withColumns(columns).select(*VARIABLE_KEY, *columns)
    joined = join_variables(tables.observations, parsed_catalog, "left")
    return joined.select(*OBSERVATION_KEY, "estimate", *columns)


def _with_derived_columns(observations: DataFrame, **columns: Column) -> DataFrame:
    return observations.withColumns(columns).select(
        *OBSERVATION_KEY, "estimate", *columns
    )
