"""Tests for consolidating spreadsheet and central history, using synthetic malformed rows."""

import json
from pathlib import Path

import pytest

from rooftally.indicators.definitions import COST_BURDEN_BY_TENURE, TOTAL_HOUSING_UNITS
from rooftally.plans.consolidate import consolidate, quarantine_table
from rooftally.plans.publish import PublishedTables
from rooftally.plans.refresh import Refresher
from rooftally.workspace import get_shared_dir
from tests.builders import (
    collect_row_counts,
    county,
    history,
    collect_tuples,
    make_tables,
    make_sheet_tab,
    get_file_mtimes,
    read_stored_rows,
)


@pytest.fixture
def source(spark, tmp_path):
    housing_unit_rows = history(
        "total_housing_units",
        {"period": "2009–2013", "measure_1": 53.099999999999994, "dim_1": "unused"},
        {"period": " 2013", "geography": "Oak County, AB ", "measure_1": 53.1},
        {"period": "2009-2013", "measure_1": 54},
        {"period": "13"},
        {"geography": " "},
    )
    cost_burden_rows = history(
        "cost_burden_by_tenure", {"measure_1": 40}, {"measure_1": None}
    )
    other_rows = history("median_gross_rent_by_tract", {}) + history("vacancy_rate", {})
    header = ["Geography", "Year", "Total Units", "Percentage"]
    geography = "Oak County, AB"
    return make_tables(
        spark,
        tmp_path,
        indicator_history=housing_unit_rows + cost_burden_rows + other_rows,
        sheet_rows=[
            *make_sheet_tab(
                1,
                "total_housing_units",
                header,
                [geography, "2013", "53.1"],
                [geography, "2013", "?"],
            ),
            *make_sheet_tab(
                2, "cost_burden_by_tenure", header, [geography, "2019", "", "41%"]
            ),
        ],
        observations=[county("B25001_001", 60)],
    )


def get_change_counts(result):
    return {row.indicator: row for row in result.changes().collect()}


def test_rows_are_repaired_counted_or_quarantined_with_a_reason(
    spark, tmp_path, source
):
    target = PublishedTables(spark, str(tmp_path / "published"))
    consolidated_df = consolidate(source, target, preview=False).rows()
    assert set(
        collect_tuples(
            consolidated_df.select("period", "measure_1", "from_history", "from_sheets")
        )
    ) == {
        ("2009-2013", 53.1, 2, 1),
        ("2009-2013", 54, 1, 0),
        ("2015-2019", 41, 0, 1),
    }
    assert collect_row_counts(target.rows()) == collect_row_counts(
        consolidated_df.drop("from_history", "from_sheets")
    )

    quarantined = {row.reason: row for row in quarantine_table(target).read().collect()}
    assert {reason: row.source for reason, row in quarantined.items()} == {
        "bad_number": "sheet_rows",
        "bad_period": "indicator_history",
        "no_geography": "indicator_history",
        "no_geoid": "indicator_history",
        "other_indicator": "indicator_history",
    }
    assert json.loads(quarantined["bad_number"].content)[-1] == "?"
    assert json.loads(quarantined["no_geography"].content)["geography"] == " "


def test_refresh_extends_consolidated_table_and_rerun_preserves_rows(
    spark, tmp_path, source
):
    target = PublishedTables(spark, str(tmp_path / "published"))
    consolidate(source, target, preview=False)
    Refresher(source, target, [TOTAL_HOUSING_UNITS]).refresh(2019, preview=False)
    refreshed = read_stored_rows(target.table(TOTAL_HOUSING_UNITS))
    assert [row[-1] for row in refreshed] == [60, 53.1, 54]
    consolidate(source, target, preview=False)
    assert read_stored_rows(target.table(TOTAL_HOUSING_UNITS)) == refreshed

    mtimes_before = get_file_mtimes(target.folder)
    counts = get_change_counts(consolidate(source, target))["total_housing_units"]
    assert (counts.published_rows, counts.merged_rows, counts.sheet_only_rows) == (
        3,
        3,
        0,
    )
    assert get_file_mtimes(target.folder) == mtimes_before


def test_preview_counts_and_rows_match_live_run(spark, tmp_path, source):
    target = PublishedTables(spark, str(tmp_path / "published"))
    shared_mtimes = get_file_mtimes(get_shared_dir(spark))
    preview = consolidate(source, target)
    counts = {name: row[1:] for name, row in get_change_counts(preview).items()}
    # Row counts, in order: stored, imported, published, quarantined, repaired, merged, sheet-only, dropped.
    assert counts.pop("total_housing_units") == (5, 2, 0, 3, 3, 2, 0, 2)
    assert counts.pop("cost_burden_by_tenure") == (2, 1, 0, 0, 1, 1, 1, 2)
    assert counts.pop("median_gross_rent_by_tract") == (1, 0, 0, 1, 0, 0, 0, 0)
    assert [*counts.values()] == [(0,) * 8] * 11

    specs = (TOTAL_HOUSING_UNITS, COST_BURDEN_BY_TENURE)
    preview_rows = [collect_tuples(preview.table(spec)) for spec in specs]
    quarantined = collect_row_counts(preview.quarantined())
    assert not Path(target.folder).exists()
    assert get_file_mtimes(get_shared_dir(spark)).items() <= shared_mtimes.items()

    live = consolidate(source, target, preview=False)
    assert [read_stored_rows(target.table(spec)) for spec in specs] == preview_rows
    assert collect_row_counts(quarantine_table(target).read()) == quarantined
    assert get_change_counts(live) == get_change_counts(preview)
