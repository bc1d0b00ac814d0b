"""End-to-end CLI tests, from preview to export."""

import pytest

from rooftally.cli import main
from rooftally.indicators.definitions import TOTAL_HOUSING_UNITS
from rooftally.plans.export import read_export
from rooftally.plans.publish import PublishedTables
from rooftally.sources.extracts import Area
from tests.builders import (
    county,
    history,
    collect_tuples,
    make_tables,
    place,
    make_sheet_tab,
)


def test_preview_publish_and_export_one_county(spark, tmp_path, capsys):
    rows = [county("B25001_001", 9), place("Elm city", "B25001_001", 4)]
    rows += [place("Ash city", "B25001_001", 1), county("B25001_001", 8, acs_year=2018)]
    data_dir = make_tables(spark, tmp_path, observations=rows).folder
    tables_dir = tmp_path / "tables"
    options = [
        "--data",
        data_dir,
        "--tables",
        str(tables_dir),
        "--only",
        "total_housing_units",
    ]
    options += ["--county", "01001", "--place", "Elm"]

    main(["refresh", "--release", "2019", *options])
    assert "Elm, AB" in capsys.readouterr().out
    assert not tables_dir.exists()

    main(["catch-up", "--live", *options])
    main(["catch-up", "--live", "--stepwise", *options])
    main(["export", "--tables", str(tables_dir), "--output", str(tmp_path / "csv")])
    assert collect_tuples(
        read_export(spark, str(tmp_path / "csv"), TOTAL_HOUSING_UNITS)
    ) == [
        ("Oak County, AB", "2015-2019", 9),
        ("Elm, AB", "2015-2019", 4),
        ("Oak County, AB", "2014-2018", 8),
    ]


def test_dashboards_command_previews_publishes_and_writes_sheet_tabs(spark, tmp_path):
    header = ["Geography", "Year", "Total Units"]
    source = make_tables(
        spark,
        tmp_path,
        dashboards=[{"dashboard_id": 7, "state_fips": "01", "county_fips": "001"}],
        observations=[county("B25001_001", 8, acs_year=2018), county("B25001_001", 9)],
        sheet_rows=make_sheet_tab(
            7, "total_housing_units", header, ["Oak", "2009-2013", "7"]
        ),
    )
    command = [
        "dashboards",
        "--data",
        source.folder,
        "--tables",
        str(tmp_path / "tables"),
    ]
    main([*command, "--release", "2019"])
    assert not (tmp_path / "tables").exists()

    main(
        [*command, "--release", "2018", "--live", "--sheets", str(tmp_path / "sheets")]
    )
    sheets_df = spark.read.parquet(str(tmp_path / "sheets")).orderBy("row_no")
    assert collect_tuples(sheets_df.select("tab_id", "cells")) == [
        (7, header),
        (7, ["Oak County, AB", "2014-2018", "8"]),
        (7, ["Oak", "2009-2013", "7"]),
    ]


def test_widen_flag_adds_places_to_existing_area(spark, tmp_path):
    rows = [place(f"{name} city", "B25001_001", 1) for name in ("Ash", "Elm", "Yew")]
    target = PublishedTables(spark, str(tmp_path / "tables"))
    command = [
        "refresh",
        "--data",
        make_tables(spark, tmp_path, observations=rows).folder,
    ]
    command += [
        "--tables",
        target.folder,
        "--release",
        "2019",
        "--live",
        "--county",
        "01001",
    ]
    command += ["--only", "total_housing_units"]
    main([*command, "--place", "Ash"])
    main([*command, "--place", "Elm", "--widen"])
    assert target.area() == Area("01", "001", ["Ash", "Elm"])
    published = target.table(TOTAL_HOUSING_UNITS).read().collect()
    assert {row.Geography for row in published} == {"Ash, AB", "Elm, AB"}


def test_consolidate_only_previews_without_live_flag(spark, tmp_path, capsys):
    history_rows = history("total_housing_units", {"period": "2013", "measure_1": 7})
    source = make_tables(spark, tmp_path, indicator_history=history_rows)
    tables_dir = tmp_path / "tables"
    command = ["consolidate", "--data", source.folder, "--tables", str(tables_dir)]
    main([*command, "--show", "total_housing_units"])
    stdout = capsys.readouterr().out
    assert (
        "repaired_rows" in stdout and "2009-2013" in stdout and not tables_dir.exists()
    )
    main([*command, "--live"])
    assert PublishedTables(spark, str(tables_dir)).rows().count() == 1


def test_lists_and_runs_jobs(spark, small_data, tmp_path, capsys):
    main(["jobs"])
    assert "history_gaps" in capsys.readouterr().out
    main(
        [
            "run",
            "history_gaps",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "gaps"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "gaps")).count() > 0


def test_place_option_requires_county():
    with pytest.raises(SystemExit):
        main(["catch-up", "--data", "in", "--tables", "out", "--place", "Elm"])
