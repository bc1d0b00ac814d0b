"""Test deriving, merging, sorting and publishing indicators on small, hand-checkable inputs."""

import csv
import shutil
from dataclasses import replace
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import lit, raise_error

from rooftally.codes import VALUE_BRACKETS
from rooftally.indicators import definitions
from rooftally.indicators.definitions import INDICATORS, TOTAL_HOUSING_UNITS
from rooftally.indicators.spec import Indicator, Measure
from rooftally.plans import staging
from rooftally.plans.export import export_csv, read_export
from rooftally.plans.merge import latest_record_aggs
from rooftally.plans.publish import PublishedTables
from rooftally.plans.refresh import Refresher
from rooftally.schemas import COMMON_LAYOUT
from rooftally.sources.extracts import Area
from rooftally.sources.tables import Tables
from rooftally.sources.versioned import VersionedTable
from rooftally.workspace import get_shared_dir
from tests.builders import (
    collect_row_counts,
    county,
    make_catalog_entry,
    history,
    collect_tuples,
    make_tables,
    place,
    get_file_mtimes,
    read_stored_rows,
    tract,
)


@pytest.fixture
def target(spark, tmp_path):
    return PublishedTables(spark, str(tmp_path / "published"))


@pytest.fixture
def refreshed(spark, tmp_path, target):
    """Return a function that publishes an indicator's 2019 release and reads it in stored order."""

    def refresh_indicator(indicator, **table_rows):
        source = make_tables(spark, tmp_path, **table_rows)
        Refresher(source, target, [indicator]).refresh(2019, preview=False)
        return read_stored_rows(target.table(indicator))

    return refresh_indicator


def read_published_rows(published):
    return {spec.name: read_stored_rows(published.table(spec)) for spec in INDICATORS}


def test_unknown_income_brackets_stay_separate_and_sort_last(refreshed):
    estimates = {
        ("Owner", "Not stated"): 4,
        ("Owner", "No cash income"): 6,
        ("Owner", "$150,000 or more"): None,
        ("Owner", "Less than $5,000"): 9,
        ("Percent owner", "Less than $5,000"): 47.4,
        ("Owner", "Median (dollars)"): 50_000,
        ("Percent renter", "$5,000 to $9,999"): 2.5,
    }
    catalog = [
        make_catalog_entry(
            f"S2503_{n}",
            f"Estimate!!{tenure}-occupied!!All!!HOUSEHOLD INCOME!!{bracket}",
        )
        for n, (tenure, bracket) in enumerate(estimates)
    ]
    rows = [
        county(f"S2503_{n}", value) for n, value in enumerate(estimates.values())
    ] * 2
    table = refreshed(
        definitions.INCOME_BY_TENURE, observations=rows, variable_catalog=catalog
    )
    assert [row[2:] for row in table] == [
        ("Owner Occupied", "Less than $5,000", 9, 47.4),
        ("Owner Occupied", "$150,000 or more", 0, 0),
        ("Owner Occupied", None, 4, 0),
        ("Owner Occupied", None, 6, 0),
        ("Renter Occupied", "$5,000 to $9,999", 0, 2.5),
    ]


def test_value_brackets_sort_ascending_and_same_name_places_are_summed(refreshed):
    catalog = [
        make_catalog_entry(
            f"DP04_{n}", f"Estimate!!VALUE!!Owner-occupied units!!{bracket}"
        )
        for n, bracket in enumerate(sorted(VALUE_BRACKETS))
    ]
    rows = [
        place(name, f"DP04_{n}", 2)
        for n in range(8)
        for name in ("Elm city", "Elm town")
    ]
    spec = definitions.OWNER_VALUE_DISTRIBUTION
    table = refreshed(spec, observations=rows, variable_catalog=catalog)
    assert table == [
        ("Elm, AB", "2015-2019", bracket, 0, 4) for bracket in VALUE_BRACKETS
    ]
    assert spec.schema.names == [
        "Geography",
        "Years",
        "Value",
        "Distribution",
        "Estimated # units",
    ]


def test_keeps_row_when_code_has_no_label(refreshed):
    table = refreshed(
        definitions.HOUSING_BY_TENURE_TYPE,
        observations=[county("DP04_0047P", 40), county("DP04_0046P", 60)],
        variable_catalog=[
            make_catalog_entry("DP04_0046P", "Percent!!TENURE!!Homes!!Owner-occupied")
        ],
    )
    assert [row[2:] for row in table] == [("Owner Occupied", 60), (None, 40)]


def test_revised_value_sorts_before_history_and_deduplication_is_null_safe(refreshed):
    history_rows = history(
        "total_housing_units",
        {"period": None, "measure_1": 1},
        {"period": "2014-2018", "measure_1": 43},
        {"measure_1": 45},
        {"measure_1": 45, "dim_2": "a column that the indicator lacks"},
        {"geography": "Elm, AB", "measure_1": None},
    )
    rows = [place("Elm city", "B25001_001", None), county("B25001_001", 44)]
    assert refreshed(
        TOTAL_HOUSING_UNITS, observations=rows, indicator_history=history_rows
    ) == [
        ("Oak County, AB", "2015-2019", 44),
        ("Elm, AB", "2015-2019", None),
        ("Oak County, AB", "2015-2019", 45),
        ("Oak County, AB", "2014-2018", 43),
        ("Oak County, AB", None, 1),
    ]


def test_latest_record_aggs_are_exact_at_integer_limits(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    rows = [
        (1, 2**31 - 1, max_long),
        (1, 2**31 - 2, min_long),
        (2, -5, min_long + 1),
        (2, -5, 0),
        (2, -6, min_long),
    ]
    grouped = spark.createDataFrame(rows, "key int, batch int, row_id long").groupBy(
        "key"
    )
    assert sorted(collect_tuples(grouped.agg(*latest_record_aggs()))) == [
        rows[0],
        rows[2],
    ]


def test_cost_burden_keeps_max_value_per_county(refreshed):
    shares = {
        "0141P": 5.3,
        "0142P": 38.4,
        "0114P": 4,
        "0115P": 40,
        "0123P": 9,
        "0124P": None,
    }
    rows = [county(f"DP04_{line}", share) for line, share in shares.items()]
    rows.append(county("DP04_0141P", 1, geoid="01003", geo_name="Ash County, Abalia"))
    history_rows = history(
        "cost_burden_by_tenure",
        {"dim_1": "Renters", "measure_1": 43.7},
        {"dim_1": "Owners with a Mortgage", "measure_1": 45},
        {"dim_1": "Renters", "geography": "Ash County, AB", "measure_1": None},
    )
    spec = definitions.COST_BURDEN_BY_TENURE
    table = refreshed(spec, observations=rows, indicator_history=history_rows)
    assert [(row[0][:3], *row[2:]) for row in table] == [
        ("Oak", "Owners with a Mortgage", 45),
        ("Oak", "Renters", 43.7),
        ("Ash", "Renters", 1),
        ("Oak", "Owners without a Mortgage", None),
    ]


def test_new_indicator_requires_only_a_spec(refreshed):
    vacancy_spec = Indicator(
        name="vacancy_rate",
        table_id="DP04",
        levels=("county",),
        label_has=("Percent", "!!Standing empty"),
        measures=(Measure("Vacant (%)"),),
    )
    table = refreshed(
        vacancy_spec,
        observations=[county("DP04_0003P", 7.5), county("DP04_0003", 300)],
        variable_catalog=[
            make_catalog_entry("DP04_0003P", "Percent!!STOCK!!Standing empty")
        ],
        indicator_history=history(
            "vacancy_rate", {"period": "2009-2013", "measure_1": 9}
        ),
    )
    assert table == [
        ("Oak County, AB", "2015-2019", 7.5),
        ("Oak County, AB", "2009-2013", 9),
    ]


def test_backfill_labels_each_release_with_its_own_catalog(spark, tmp_path, target):
    spec = definitions.DISABILITY_BY_POVERTY
    statuses = ["With a Disability", "No Disability"]
    catalog = [
        make_catalog_entry(
            f"S1811_{n}",
            f"Estimate!!{status}!!MEANS!!All!!Under the poverty level",
            year,
        )
        for year, ordered_statuses in ((2018, statuses), (2019, statuses[::-1]))
        for n, status in enumerate(ordered_statuses)
    ]
    rows = [
        county(f"S1811_{n}", n, acs_year=year) for n in (0, 1) for year in (2018, 2019)
    ]
    history_rows = history(spec.name, {"measure_1": 99}) + history(
        "total_housing_units", {}
    )
    source = make_tables(
        spark,
        tmp_path,
        observations=rows * 2,
        variable_catalog=catalog,
        indicator_history=history_rows,
    )
    target.publish(source.history, [spec, TOTAL_HOUSING_UNITS])
    mtimes_before = get_file_mtimes(target.table(TOTAL_HOUSING_UNITS).path)

    Refresher(source, target, [spec]).backfill(
        [2018, 2019], preview=False, keep_equal_rows=True
    )
    assert [(row[1], *row[3:]) for row in read_stored_rows(target.table(spec))] == [
        ("2015-2019", "No Disability", 0),
        ("2015-2019", "Disability", 1),
        ("2014-2018", "No Disability", 1),
        ("2014-2018", "Disability", 0),
    ]
    assert get_file_mtimes(target.table(TOTAL_HOUSING_UNITS).path) == mtimes_before


def test_area_filter_keeps_its_county_and_named_places(spark, tmp_path, target):
    names = ["Elm city", "Oak town", "Oak township", "New Oak town"]
    rows = [place(name, "B25001_001", 1) for name in names]
    rows += [
        county("B25001_001", 1),
        county("B25001_001", 2, county_fips="003", geoid="01003"),
    ]
    refresher = Refresher(
        make_tables(spark, tmp_path, observations=rows),
        target,
        [TOTAL_HOUSING_UNITS],
        Area("01", "001", ["Oak town"]),
    )
    for anchored, township in ((False, "Oakship, AB"), (True, "Oak township, AB")):
        df = (
            replace(refresher, anchored_names=anchored)
            .refresh(2019)
            .table(TOTAL_HOUSING_UNITS)
        )
        assert [row.Geography for row in df.collect()] == [
            "Oak County, AB",
            "Oak, AB",
            township,
        ]


def test_area_history_is_filtered_to_current_and_past_geographies(
    spark, tmp_path, target
):
    rows = [county("B25001_001", 1), tract(1, "A_1", 1, acs_year=2014)]
    rows += [
        place("Elm city", "A_1", 1, acs_year=2014),
        place("Ash city", "B25001_001", 2),
    ]
    names = [
        "Oak County, AB",
        "Elm, AB",
        "Ash, AB",
        "Oak County, AB ",
        "Census Tract 1",
        None,
    ]
    history_rows = history(
        "total_housing_units", *({"geography": name} for name in names)
    )
    history_rows += history("income_by_age", {"geography": "Elm, AB"})
    geoids = ({"geoid": geoid} for geoid in ("01001000001", "01001", None))
    history_rows += history("median_gross_rent_by_tract", *geoids)
    source = make_tables(
        spark, tmp_path, observations=rows, indicator_history=history_rows
    )
    area_history_df = Refresher(
        source, target, area=Area("01", "001", ["Elm"])
    ).history()
    assert sorted(collect_tuples(area_history_df.select("indicator", "row_id"))) == [
        ("median_gross_rent_by_tract", 1),
        ("total_housing_units", 1),
        ("total_housing_units", 2),
    ]


def test_rejects_overwriting_tables_of_another_area(spark, tmp_path):
    rows = [
        county("B25001_001", 1),
        county("B25001_001", 2, county_fips="003", geoid="01003"),
    ]
    source = make_tables(spark, tmp_path, observations=rows)
    areas = [
        None,
        Area("01", "001", ["Elm", "Ash"]),
        Area("01", "001", ["Elm"]),
        Area("01", "003"),
    ]

    def backfill(folder, area):
        target = PublishedTables(spark, str(tmp_path / folder))
        Refresher(source, target, [TOTAL_HOUSING_UNITS], area).backfill(
            [2019], preview=False
        )

    for folder, published_area in (("everywhere", areas[0]), ("oak", areas[1])):
        backfill(folder, published_area)
        mtimes_before = get_file_mtimes(tmp_path / folder)
        for other_area in (area for area in areas if area != published_area):
            with pytest.raises(ValueError, match="has the tables for"):
                backfill(folder, other_area)
        assert get_file_mtimes(tmp_path / folder) == mtimes_before
    backfill("oak", Area("01", "001", ["Ash", "", "Elm"]))


def test_initial_load_needs_no_history_and_preserves_leading_zeros(
    spark, tmp_path, target
):
    full_source = make_tables(
        spark, tmp_path, observations=[tract(7, "DP04_0089", 1000)]
    )
    shutil.copytree(
        full_source.folder,
        tmp_path / "new",
        ignore=shutil.ignore_patterns("indicator_*"),
    )
    result = Refresher(Tables(spark, str(tmp_path / "new")), target).refresh(
        2019, preview=False
    )
    table = target.table(definitions.MEDIAN_HOME_VALUE_BY_TRACT)
    assert collect_tuples(table.read()) == [
        ("01001000007", "Census Tract 7", "2015-2019", 1000)
    ]
    assert sorted(result.published_counts.values()) == [0] * 13 + [1]
    assert dict(collect_tuples(target.row_counts())) == result.published_counts


def test_rejects_history_with_numeric_geoids(spark, tmp_path, target):
    source = make_tables(spark, tmp_path)
    invalid_history = source.history.withColumn("geoid", lit(1001000007)).toPandas()
    invalid_history.to_parquet(source.path("indicator_history"))
    with pytest.raises(TypeError, match="GEOID must be text"):
        Refresher(source, target, [definitions.MEDIAN_GROSS_RENT_BY_TRACT]).refresh(
            2019
        )


def test_preview_writes_nothing_and_refresh_is_idempotent(spark, small_data, target):
    refresher = Refresher(Tables(spark, small_data), target)
    mtimes_before = get_file_mtimes(get_shared_dir(spark))
    preview = refresher.refresh(2019)
    preview_rows = {
        spec.name: collect_tuples(preview.table(spec)) for spec in INDICATORS[::4]
    }
    expected_counts = dict(
        collect_tuples(preview.changes().select("indicator", "merged_rows"))
    )
    refresher.backfill([2019]).changes().collect()
    assert not Path(target.folder).exists()
    assert get_file_mtimes(get_shared_dir(spark)) == mtimes_before

    assert refresher.refresh(2019, preview=False).published_counts == expected_counts
    first_run_rows = read_published_rows(target)
    assert preview_rows.items() <= first_run_rows.items()
    assert get_file_mtimes(get_shared_dir(spark)).items() <= mtimes_before.items()

    changes_df = refresher.refresh(2019, preview=False).changes()
    assert changes_df.where("added_rows + dropped_rows > 0").isEmpty()
    assert read_published_rows(target) == first_run_rows


def test_catch_up_matches_per_release_refresh(spark, small_data, tmp_path, target):
    source = Tables(spark, small_data)
    growth_df = (
        Refresher(source, target).catch_up(preview=False).growth(source.observations)
    )

    incremental_target = PublishedTables(spark, str(tmp_path / "stepwise"))
    assert collect_row_counts(growth_df) == collect_row_counts(
        Refresher(source, incremental_target).catch_up_by_release()
    )
    assert read_published_rows(target) == read_published_rows(incremental_target)
    assert [incremental_target.version(spec) for spec in INDICATORS] == [6] * 14


def test_interrupted_catch_up_keeps_committed_releases(
    spark, tmp_path, target, monkeypatch
):
    rows = [county("B25001_001", year, acs_year=year) for year in (2017, 2018, 2019)]
    refresher = Refresher(
        make_tables(spark, tmp_path, observations=rows), target, [TOTAL_HOUSING_UNITS]
    )
    original_commit = VersionedTable.commit

    def fail_after_two_commits(table, version):
        if version > 2:
            raise OSError("power cut")
        original_commit(table, version)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "commit", fail_after_two_commits)
        refresher.catch_up_by_release()
    table = target.table(TOTAL_HOUSING_UNITS)
    assert [row[-1] for row in read_stored_rows(table)] == [2018, 2017]
    assert [row.added_rows for row in refresher.catch_up_by_release().collect()] == [
        0,
        0,
        1,
    ]
    assert [row[-1] for row in read_stored_rows(table)] == [2019, 2018, 2017]
    assert not [*Path(get_shared_dir(spark)).glob("derived-*")]


def test_rerun_recovers_from_partial_failure(spark, small_data, target, monkeypatch):
    refresher = Refresher(Tables(spark, small_data), target)
    expected = collect_row_counts(refresher.refresh(2019).merged.select(*COMMON_LAYOUT))
    target.publish(refresher.source.history)
    rows_before = read_published_rows(target)
    original_stage = VersionedTable.stage

    def failing_stage(table, df):
        should_fail = table.path.endswith("/median_gross_rent")
        return original_stage(
            table, df.where(raise_error("disk full").isNull()) if should_fail else df
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(VersionedTable, "stage", failing_stage)
        refresher.refresh(2019, preview=False)
    is_updated = [
        rows != rows_before[name] for name, rows in read_published_rows(target).items()
    ]
    assert is_updated == [True] * 7 + [False] * 7

    refresher.refresh(2019, preview=False)
    assert collect_row_counts(target.rows()) == expected


def test_each_published_table_is_merged_sorted_and_written_in_one_query(
    spark, small_data, tmp_path, target, many_partitions, plans_run
):
    refresher = Refresher(Tables(spark, small_data), target)
    target.publish(
        refresher.source.history.union(refresher.source.history.where("row_id % 3 = 0"))
    )
    global_sort_target = PublishedTables(spark, str(tmp_path / "in_one_sort"))
    global_sort_target.publish(refresher.refresh(2019).merged)

    plans_run.clear()
    refresher.refresh(2019, preview=False)
    assert read_published_rows(target) == read_published_rows(global_sort_target)
    derivation_plan, *write_plans = plans_run
    assert (
        "observations.parquet" in derivation_plan
        and target.folder not in derivation_plan
    )
    assert [plan.count(target.folder) for plan in write_plans] == [1] * len(INDICATORS)
    assert not any(
        "observations.parquet" in plan or "decimal" in plan for plan in write_plans
    )


def test_sort_order_is_preserved_across_multiple_files(
    spark, small_data, target, configure
):
    spec = definitions.INCOME_BY_TENURE
    refresher = Refresher(Tables(spark, small_data), target, [spec])
    refresher.refresh(2019, preview=False)
    single_file_rows = read_stored_rows(target.table(spec))

    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "25",
        }
    )
    for _ in range(2):
        refresher.refresh(2019, preview=False)
    assert len(target.table(spec).read().inputFiles()) > 8
    assert read_stored_rows(target.table(spec)) == single_file_rows


def test_global_sort_orders_all_tables_despite_cache_eviction(
    spark, small_data, target, many_partitions, monkeypatch
):
    refresher = Refresher(Tables(spark, small_data), target)
    merged_df = refresher.refresh(2019).merged.checkpoint()
    expected = {
        spec.name: collect_tuples(staging.to_sorted_display_table(merged_df, spec))
        for spec in INDICATORS
    }
    jsc = spark.sparkContext._jsc
    original_stage = VersionedTable.stage
    cached_before = set(jsc.getPersistentRDDs())
    start_barrier = Barrier(len(INDICATORS))

    def stage_after_eviction(table, df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "InMemoryRelation" in plan and "Sort" not in plan
        if table.path.endswith(TOTAL_HOUSING_UNITS.name):
            (sorted_rdd_id,) = set(jsc.getPersistentRDDs()) - cached_before
            jsc.sc().env().blockManager().master().removeRdd(sorted_rdd_id, True)
        start_barrier.wait(timeout=120)
        return original_stage(table, df)

    monkeypatch.setattr(VersionedTable, "stage", stage_after_eviction)
    refresher.refresh(2019, preview=False)
    assert read_published_rows(target) == expected
    assert set(jsc.getPersistentRDDs()) <= cached_before


def test_csv_part_files_sorted_by_name_match_row_order(
    spark, small_data, tmp_path, many_partitions
):
    exported_df = export_csv(Tables(spark, small_data).history, str(tmp_path))
    sorted_rows = exported_df.orderBy("position").collect()
    for spec in INDICATORS:
        csv_rows = []
        for part_file in sorted((tmp_path / spec.name).glob("part-*")):
            header, *lines = csv.reader(
                part_file.read_text(encoding="utf-8").splitlines()
            )
            assert header == spec.schema.names
            csv_rows += [line[: -len(spec.measures)] for line in lines]
        text_columns = list(spec.headers)[: -len(spec.measures)]
        indicator_rows = [row for row in sorted_rows if row.indicator == spec.name]
        assert csv_rows == [
            [row[name] or "" for name in text_columns] for row in indicator_rows
        ]


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    spec = definitions.MEDIAN_HOME_VALUE_BY_TRACT
    names = ['The "Narrows", east', " Zélal ", "back\\slash", "two\nlines", "", None]
    rows = [
        {"geoid": "01001000007", "geography": name, "measure_1": 0.1 + 0.2}
        for name in names
    ]
    source = make_tables(
        spark, tmp_path, indicator_history=history(spec.name, *rows, {})
    )
    export_csv(source.history, str(tmp_path / "csv"), [spec])
    round_trip_df = read_export(spark, str(tmp_path / "csv"), spec)
    assert collect_row_counts(round_trip_df) == collect_row_counts(
        staging.to_display_table(source.history, spec)
    )
