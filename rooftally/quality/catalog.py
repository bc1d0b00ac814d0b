"""Checks that the catalog is consistent with the observations and the indicators' text matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from rooftally.functions.labels import extract_table_id
from rooftally.functions.text import any_of
from rooftally.indicators.definitions import INDICATORS
from rooftally.indicators.spec import Indicator, belongs_to_indicators
from rooftally.operators.dedup import distinct_observations
from rooftally.operators.joins import broadcast_if_few, broadcast_if_small
from rooftally.plans.derive import (
    cross_join_indicators,
    null_unlisted_brackets,
    select_observations,
)
from rooftally.schemas import DIMENSIONS, OBSERVATION_KEY, VARIABLE_KEY
from rooftally.workspace import checkpoint


def profile_variables(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile each variable per release: coverage, range, and whether it is labelled and fetched.

    An estimate is ``unreliable`` if its margin of error is more than half its value.
    """
    estimate = col("estimate")
    count_exprs = {
        "raw_rows": F.sum("count"),
        "geographies": count("*"),
        "null_estimates": count_if(estimate.isNull()),
        "unreliable": count_if((estimate > 0) & (col("moe") > estimate / 2)),
    }
    variable_stats = (
        observations.groupBy(*OBSERVATION_KEY, "estimate", "moe")
        .count()
        .groupBy(*VARIABLE_KEY)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min(estimate).alias("min_estimate"),
            F.max(estimate).alias("max_estimate"),
        )
    )
    catalog_keys = catalog.select(*VARIABLE_KEY, lit(True).alias("is_listed"))
    status = (
        when(col("is_listed").isNull(), "unlabelled")
        .when(col("raw_rows").isNull(), "unfetched")
        .otherwise("ok")
    )
    return (
        variable_stats.join(catalog_keys, list(VARIABLE_KEY), "full")
        .select(
            *VARIABLE_KEY,
            status.alias("status"),
            *count_exprs,
            "min_estimate",
            "max_estimate",
        )
        .fillna(0, list(count_exprs))
    )


def find_label_changes(catalog: DataFrame) -> DataFrame:
    """Find the codes that each release added, removed or relabelled since the previous year.

    ``moved_from`` is the code that had the new label in the previous year, if any.
    """
    next_year = (col("acs_year") + 1).alias("acs_year")
    previous = catalog.select(next_year, "variable", col("label").alias("old_label"))
    current = catalog.select(*VARIABLE_KEY, col("label").alias("new_label"))
    comparable_years = previous.select("acs_year").intersect(current.select("acs_year"))
    table_id = extract_table_id(col("variable")).alias("table_id")
    previous_codes = previous.groupBy(
        "acs_year", table_id, col("old_label").alias("new_label")
    ).agg(F.min("variable").alias("moved_from"))
    change_type = (
        when(col("old_label").isNull(), "added")
        .when(col("new_label").isNull(), "removed")
        .otherwise("relabelled")
    )
    return (
        previous.join(current, list(VARIABLE_KEY), "full")
        .filter(~col("old_label").eqNullSafe(col("new_label")))
        .join(broadcast_if_small(comparable_years), "acs_year", "left_semi")
        .select("*", table_id)
        .join(
            broadcast_if_small(previous_codes),
            ["acs_year", "table_id", "new_label"],
            "left",
        )
        .select(
            *VARIABLE_KEY,
            change_type.alias("change"),
            "old_label",
            "new_label",
            "moved_from",
        )
    )


def report_drift(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``find_label_changes`` with the count of distinct observations each change affects."""
    changes = checkpoint(find_label_changes(catalog))
    changed_keys = broadcast_if_few(changes.select(*VARIABLE_KEY))
    affected_counts = (
        distinct_observations(
            observations.join(changed_keys, list(VARIABLE_KEY), "left_semi")
        )
        .groupBy(*VARIABLE_KEY)
        .agg(count("*").alias("affected_rows"))
    )
    return changes.join(affected_counts, list(VARIABLE_KEY), "left").fillna(
        0, ["affected_rows"]
    )


def check_selections(
    observations: DataFrame,
    catalog: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
) -> DataFrame:
    """Count and validate the observations that each indicator selects in each release.

    A reworded label silently produces no rows or null dimensions. Either one fails this check.
    """
    selected = null_unlisted_brackets(
        select_observations(observations, catalog, indicators), indicators
    )
    has_null_dimension = any_of(
        belongs_to_indicators(spec for spec in indicators if name in spec.headers)
        & col(name).isNull()
        for name in DIMENSIONS
    )
    null_flags = [
        col("estimate").isNull().alias("no_value"),
        has_null_dimension.alias("no_dimension"),
    ]
    counts = (
        distinct_observations(selected, "indicator", *null_flags)
        .groupBy("acs_year", "indicator")
        .agg(
            count("*").alias("selected_rows"),
            count_distinct("variable").alias("variables"),
            count_distinct("geoid").alias("geographies"),
            count_if("no_value").alias("null_estimates"),
            count_if("no_dimension").alias("null_dimensions"),
        )
    )
    return (
        cross_join_indicators(observations.select("acs_year").distinct(), indicators)
        .join(counts, ["acs_year", "indicator"], "left")
        .fillna(0)
        .withColumn(
            "passed", (col("selected_rows") > 0) & (col("null_dimensions") == 0)
        )
    )
