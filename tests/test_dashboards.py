"""Tests for batch dashboard refreshes and detection of rows changed by corrections."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from rooftally.ingest.sheets import parse_sheet_rows, rejected_sheet_rows
from rooftally.operators import joins
from rooftally.plans.dashboards import (
    DASHBOARD_ROWS_SCHEMA,
    DashboardTables,
    merge_dashboards,
    refresh_every_dashboard,
)
from rooftally.plans.jobs import dashboard_sheets, refresh_corrected_indicators
from rooftally.sources.tables import Tables
from rooftally.workspace import get_shared_dir
from tests.builders import (
    collect_row_counts,
    make_correction,
    county,
    make_catalog_entry,
    collect_tuples,
    make_tables,
    place,
    make_sheet_tab,
    get_file_mtimes,
)


def test_each_dashboard_is_scoped_to_its_area_and_history(spark, tmp_path):
    oak_county_fips = {"state_fips": "01", "county_fips": "001"}
    header = ["Geography", "Year", "Total Units"]
    source = make_tables(
        spark,
        tmp_path,
        dashboards=[
            {
                "dashboard_id": 1,
                **oak_county_fips,
                "place_prefixes": ["Elm", "Elm city", "", None],
            },
            {"dashboard_id": 900, **oak_county_fips},
            {
                "dashboard_id": 3,
                "state_fips": "02",
                "county_fips": "001",
                "place_prefixes": ["E"],
            },
        ],
        observations=[
            county("B25001_001", 9),
            *[place("Elm city", "B25001_001", 4)] * 2,
        ],
        sheet_rows=[
            *make_sheet_tab(
                900,
                "total_housing_units",
                header,
                ["Oak", "2013", "8"],
                ["Oak", "", "?"],
            ),
            *make_sheet_tab(
                77, "total_housing_units", header, ["Unknown dashboard", "2013", "1"]
            ),
        ],
    )
    target = DashboardTables(spark, str(tmp_path / "published"))
    preview_rows = collect_row_counts(refresh_every_dashboard(source, target, 2019))
    assert not Path(target.folder).exists()
    assert (
        collect_row_counts(refresh_every_dashboard(source, target, 2019, preview=False))
        == preview_rows
    )

    def get_dashboard_rows(dashboard_id):
        return collect_tuples(
            target.dashboard(dashboard_id).select("geography", "measure_1")
        )

    assert get_dashboard_rows(1) == [("Oak County, AB", 9), ("Elm, AB", 4)]
    assert get_dashboard_rows(900) == [("Oak County, AB", 9), ("Oak", 8)]
    assert get_dashboard_rows(3) == get_dashboard_rows(77) == []
    rejected_df = rejected_sheet_rows(spark, target.folder).read()
    assert collect_tuples(rejected_df.select("status", "cells")) == [
        ("bad_number", ["Oak", "", "?"])
    ]


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_preview_adds_no_files_to_shared_dir(
    spark, small_data, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    shared_mtimes = get_file_mtimes(get_shared_dir(spark))
    target = DashboardTables(spark, str(tmp_path))
    assert refresh_every_dashboard(Tables(spark, small_data), target, 2019).collect()
    assert get_file_mtimes(get_shared_dir(spark)).items() <= shared_mtimes.items()
    assert get_file_mtimes(tmp_path) == {}


def test_refresh_is_incremental_and_idempotent(spark, tmp_path):
    header = ["Geography", "Year", "Total Units"]
    source = make_tables(
        spark,
        tmp_path,
        dashboards=[{"dashboard_id": 1, "state_fips": "01", "county_fips": "001"}],
        observations=[
            county("B25001_001", 8, acs_year=2018, geo_name="Old Oak County, Abalia"),
            county("B25001_001", 9),
        ],
        sheet_rows=make_sheet_tab(
            1, "total_housing_units", header, ["Oak", "2009-2013", "7"]
        ),
    )
    target = DashboardTables(spark, str(tmp_path / "published"))
    for release in (2018, 2019, 2019):
        refresh_every_dashboard(source, target, release, preview=False)
    assert collect_tuples(
        target.dashboard(1).select("geography", "period", "measure_1")
    ) == [
        ("Oak County, AB", "2015-2019", 9),
        ("Old Oak County, AB", "2014-2018", 8),
        ("Oak", "2009-2013", 7),
    ]


def test_corrections_report_only_changed_output_rows(spark, tmp_path):
    bracket_label = "Estimate!!VALUE!!Owner-occupied units!!Less than $50,000"
    codes = ("B25001_001", "DP04_0081")
    same_name_places = [
        place(name, code, 5) for name in ("Elm city", "Elm town") for code in codes
    ]
    corrected_rows = [
        place("Elm city", "B25001_001", 6),
        place("Elm city", "DP04_0081", 7),
        county("DP04_0134", 700, moe=1),
        county("DP04_0089", 9, geo_name="Ash County, Abalia"),
        county("DP04_0134", 1, acs_year=2018),
    ]
    source = make_tables(
        spark,
        tmp_path,
        observations=[
            *same_name_places,
            county("DP04_0134", 700),
            county("DP04_0089", 9),
        ],
        variable_catalog=[make_catalog_entry("DP04_0081", bracket_label)],
        corrections=[
            make_correction(n, n, row) for n, row in enumerate(corrected_rows)
        ],
    )
    changes_df = refresh_corrected_indicators(spark, source.folder)
    assert set(
        collect_tuples(changes_df.drop("geoid", "period", "dim_1", "dim_2"))
    ) == {
        # Elm town still has the old total under the same display name, so that row is not removed.
        ("added", "total_housing_units", "Elm, AB", 6, None),
        ("removed", "owner_value_distribution", "Elm, AB", 0, 10),
        ("added", "owner_value_distribution", "Elm, AB", 0, 12),
        ("removed", "median_home_value", "Oak County, AB", 9, None),
        ("added", "median_home_value", "Ash County, AB", 9, None),
    }


def test_sheet_export_and_import_round_trip(spark, medium_data):
    sheets_df = dashboard_sheets(spark, medium_data)
    tab_stats_df = sheets_df.groupBy("tab_id").agg(
        count_distinct("row_no"), F.max("row_no"), count("*")
    )
    assert all(len(set(stats[1:])) == 1 for stats in tab_stats_df.collect())

    tab_columns = ["dashboard_id", "indicator", "tab_id"]
    source_tabs, exported_tabs = (
        {row[:2]: row[2] for row in collect_row_counts(df[tab_columns])}
        for df in (Tables(spark, medium_data).read("sheet_rows"), sheets_df)
    )
    assert source_tabs.keys() & exported_tabs.keys()
    assert all(
        source_tabs.get(key, min(tab_id, -1)) == tab_id
        for key, tab_id in exported_tabs.items()
    )

    # Rows with no values are exported as blank rows, which the import skips.
    blank_df = sheets_df.filter("array_join(cells, '') = ''").select(
        "dashboard_id", "indicator"
    )
    imported_df = parse_sheet_rows(sheets_df).unionByName(
        blank_df, allowMissingColumns=True
    )
    merged_df = merge_dashboards(Tables(spark, medium_data), 2019)
    assert collect_row_counts(
        imported_df.select(*DASHBOARD_ROWS_SCHEMA.names)
    ) == collect_row_counts(merged_df.select(*DASHBOARD_ROWS_SCHEMA.names))
