"""Tests for adding places to the geographic area covered by published tables."""

from dataclasses import replace

import pytest

from rooftally.indicators.definitions import MEDIAN_HOME_VALUE, TOTAL_HOUSING_UNITS
from rooftally.plans.publish import PublishedTables
from rooftally.plans.refresh import Refresher
from rooftally.sources.extracts import Area
from rooftally.sources.versioned import VersionedTable
from tests.builders import (
    county,
    history,
    collect_tuples,
    make_tables,
    place,
    get_file_mtimes,
    read_stored_rows,
)

NARROW = Area("01", "001", ["Ash"])
WIDE = Area("01", "001", ["Elm", "Ash"])
FIRST_RUN_ROWS = [("Oak County, AB", "2014-2018", 18), ("Ash, AB", "2014-2018", 18)]
EXISTING_HISTORY_ROWS = [("Ash, AB", "2009-2013", 13)]
SECOND_RUN_ROWS = [
    (name, "2015-2019", 19) for name in ("Oak County, AB", "Ash, AB", "Elm, AB")
]


@pytest.fixture
def office(spark, tmp_path):
    """Return a Refresher with the 2018 release already published for the narrow area."""
    place_names = ("Ash", "Elm")
    rows = [
        county("B25001_001", 0),
        *(place(f"{name} city", "B25001_001", 0) for name in place_names),
    ]
    rows = [
        row | {"acs_year": 2000 + year, "estimate": year}
        for row in rows
        for year in (18, 19)
    ]
    history_values = (
        {"geography": f"{name}, AB", "period": "2009-2013", "measure_1": 13}
        for name in place_names
    )
    history_rows = history("total_housing_units", *history_values)
    source = make_tables(
        spark, tmp_path, observations=rows, indicator_history=history_rows
    )
    target = PublishedTables(spark, str(tmp_path / "published"))
    refresher = Refresher(
        source, target, [TOTAL_HOUSING_UNITS, MEDIAN_HOME_VALUE], NARROW
    )
    refresher.refresh(2018, preview=False)
    return refresher


def units(refresher):
    return read_stored_rows(refresher.target.table(TOTAL_HOUSING_UNITS))


def test_widening_adds_place_and_preserves_existing_rows(office):
    widening_refresher = replace(office, area=WIDE, widen=True)
    mtimes_before = get_file_mtimes(office.target.folder)
    expected = SECOND_RUN_ROWS + FIRST_RUN_ROWS + EXISTING_HISTORY_ROWS
    assert (
        collect_tuples(widening_refresher.refresh(2019).table(TOTAL_HOUSING_UNITS))
        == expected
    )
    assert (
        get_file_mtimes(office.target.folder) == mtimes_before
        and office.target.area() == NARROW
    )

    widening_refresher.refresh(2019, preview=False)
    assert units(office) == expected and office.target.area() == WIDE

    next_refresher = replace(office, area=WIDE)
    next_refresher.refresh(2019, preview=False)
    assert units(office) == expected
    next_refresher.catch_up(preview=False)
    assert set(units(office)) == {*expected, ("Elm, AB", "2014-2018", 18)}
    with pytest.raises(ValueError, match="has the tables for"):
        office.backfill([2019], preview=False)


def test_widening_requires_opt_in_and_superset_area(office):
    mtimes_before = get_file_mtimes(office.target.folder)
    with pytest.raises(ValueError, match="widen them"):
        replace(office, area=WIDE).refresh(2019, preview=False)
    for area in (Area("01", "001", ["Elm"]), Area("01", "003", ["Ash", "Elm"]), None):
        with pytest.raises(ValueError, match="has the tables for"):
            replace(office, area=area, widen=True).refresh(2019, preview=False)
    assert get_file_mtimes(office.target.folder) == mtimes_before


def test_failed_widening_completes_on_retry(office, monkeypatch):
    widening_refresher = replace(office, area=WIDE, widen=True)
    original_stage = VersionedTable.stage

    def refresh_with_stage_failure(indicator):
        def failing_stage(table, df):
            if table.path.endswith(indicator.name):
                raise OSError("disk full")
            return original_stage(table, df)

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(VersionedTable, "stage", failing_stage)
            widening_refresher.refresh(2019, preview=False)

    refresh_with_stage_failure(TOTAL_HOUSING_UNITS)
    assert (
        units(office) == FIRST_RUN_ROWS + EXISTING_HISTORY_ROWS
        and office.target.area() == NARROW
    )
    refresh_with_stage_failure(MEDIAN_HOME_VALUE)
    assert office.target.area() == WIDE
    widening_refresher.refresh(2019, preview=False)
    assert units(office) == SECOND_RUN_ROWS + FIRST_RUN_ROWS + EXISTING_HISTORY_ROWS


def test_shorter_place_prefix_includes_longer_prefix():
    assert NARROW.includes(Area("01", "001", ["Ash city", "", None]))
    assert not Area("01", "001", ["Ash city", ""]).includes(NARROW)
