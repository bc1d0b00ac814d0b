"""Checks on the local dashboards' geographic scopes and spreadsheet data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    sort_array,
    struct,
)

from rooftally.codes import COUNTY, PLACE, TRACT
from rooftally.ingest.sheets import STATUS_OK, parse_sheet_rows
from rooftally.operators.joins import join_on_prefix, join_skewed
from rooftally.quality.history import audit_history
from rooftally.schemas import COMMON_LAYOUT, COUNTY_KEY
from rooftally.sources.extracts import filter_observations
from rooftally.workspace import checkpoint


def check_scopes(
    observations: DataFrame, dashboards: DataFrame, release: int
) -> DataFrame:
    """Report what each dashboard's scope matches in a release, and any unmatched place prefixes."""
    geographies = filter_observations(observations, releases=[release])
    geographies = checkpoint(
        geographies.select("geo_level", *COUNTY_KEY, "geoid", "geo_name").distinct()
    )
    counties = geographies.groupBy(*COUNTY_KEY).agg(
        bool_or(col("geo_level") == COUNTY).alias("has_county"),
        count_if(col("geo_level") == TRACT).alias("tracts"),
    )
    prefixes = array_distinct(array_remove(array_compact("place_prefixes"), ""))
    dashboard_prefixes = dashboards.select(
        "dashboard_id", "state_fips", explode(prefixes).alias("prefix")
    )
    places = filter_observations(geographies, levels=[PLACE])
    matches = (
        join_on_prefix(places, dashboard_prefixes, ["state_fips"], "geo_name", "prefix")
        .groupBy("dashboard_id")
        .agg(
            count_distinct("geoid").alias("places"),
            collect_set("prefix").alias("matched"),
        )
    )
    unmatched = coalesce(array_except(prefixes, "matched"), prefixes, array())
    return (
        join_skewed(dashboards, counties, COUNTY_KEY, "left", spread_by="dashboard_id")
        .join(matches, "dashboard_id", "left")
        .withColumn("unmatched_prefixes", sort_array(unmatched))
        .select("dashboard_id", "has_county", "tracts", "places", "unmatched_prefixes")
        .fillna({"has_county": False, "tracts": 0, "places": 0})
    )


def audit_sheets(sheet_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Check whether each valid spreadsheet row exists in the central history and matches it."""
    valid_rows = parse_sheet_rows(sheet_rows).filter(col("status") == STATUS_OK)
    with_row_id = valid_rows.select(
        struct("tab_id", "row_no").alias("row_id"), *COMMON_LAYOUT
    )
    audited = audit_history(checkpoint(with_row_id), history)
    return audited.select("row_id.*", "indicator", "period", "sources", "status")
