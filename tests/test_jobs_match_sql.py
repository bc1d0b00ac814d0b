"""Check that jobs with a SQL equivalent return the same rows as DuckDB."""

import pytest

from rooftally.crosscheck import render_sql
from rooftally.operators import joins
from rooftally.registry import discover_jobs
from tests.comparison import assert_matches_sql

# These jobs are tested elsewhere using brute-force references, round trips or holdout data.
JOBS_WITHOUT_SQL = {
    "approx_geography_coverage",
    "approx_map_breaks",
    "dashboard_sheets",
    "home_value_forecast",
    "home_value_index",
    "impute_suppressed_rent",
    "label_tree_fill",
    "match_drifted_labels",
    "peer_tracts",
    "preview_sample",
    "rake_tract_brackets",
    "rent_burden_risk",
    "tract_typology",
}
EQUIVALENT_JOBS = {"previewed_rows": "refresh_all"}
JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_extract",
        "estimate_versions",
        "geography_labels",
        "sheet_history_audit",
        "tract_map_classes",
    ],
)
def test_job_matches_sql_when_lookups_exceed_broadcast_threshold(
    spark, messy_data, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_HASHES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    assert_matches_sql(JOBS[name](spark, messy_data), render_sql(name), messy_data)
