"""Test the query plan properties that jobs need in order to scale to a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rooftally.indicators.definitions import MEDIAN_HOME_VALUE
from rooftally.ingest.corrections import upsert_corrections
from rooftally.ingest.csv_extracts import ExtractTables, parse_extracts, rejected_lines
from rooftally.ingest.store import ObservationStore
from rooftally.operators.joins import broadcast_if_few, broadcast_if_small
from rooftally.plans.jobs import create_refresher
from rooftally.registry import discover_jobs
from rooftally.sources.extracts import filter_observations
from rooftally.sources.tables import Tables
from rooftally.steps import reading
from tests.builders import get_file_mtimes

REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.startswith(
        ("rooftally.quality", "rooftally.analysis", "rooftally.models")
    )
}


@pytest.fixture
def plan_of(capsys, configure):
    """Disable auto-broadcast joins and return a function that gets a DataFrame's physical plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_all_indicators_share_one_pruned_scan(spark, small_data, plan_of):
    plan = plan_of(create_refresher(spark, small_data).refresh(2019).merged)
    (scan,) = re.findall(r"FileScan.*observations\.parquet.*", plan)
    assert "EqualTo(acs_year,2019)" in scan and "EqualTo(table_id,S2503)" in scan
    assert "moe" not in scan
    assert plan.count("Exchange hashpartitioning") == 3
    assert not re.search("SortMergeJoin|SortAggregate|Python|Arrow", plan)


def test_indicator_without_sums_shuffles_only_for_merge(spark, small_data, plan_of):
    plan = plan_of(
        create_refresher(spark, small_data, MEDIAN_HOME_VALUE).refresh(2019).merged
    )
    assert "EqualTo(variable,DP04_0089)" in plan and "variable_catalog" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_consolidation_dry_run_scans_history_once(spark, small_data, plan_of):
    plan = plan_of(discover_jobs()["consolidate_dry_run"](spark, small_data))
    assert len(re.findall(r"FileScan.*indicator_history\.parquet", plan)) == 1


def test_filtered_store_read_prunes_partitions(spark, small_data, tmp_path, plan_of):
    store = ObservationStore(spark, str(tmp_path))
    store.load(Tables(spark, small_data).observations)
    plan = plan_of(
        filter_observations(
            store.read(), releases=[2019], tables=["DP04"], levels=["tract"]
        )
    )
    (partition_filters,) = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert all(value in partition_filters for value in ("2019", "DP04", "tract"))


def test_lookup_is_broadcast_only_within_threshold(spark, small_data, plan_of):
    tables = Tables(spark, small_data)
    for broadcast_fn in (broadcast_if_small, broadcast_if_few):
        for threshold, expected_join in (
            (10**6, "BroadcastHashJoin"),
            (10, "SortMergeJoin"),
        ):
            lookup_df = broadcast_fn(tables.state_names, threshold)
            assert expected_join in plan_of(
                tables.observations.join(lookup_df, "state_fips")
            )
    unknown_size_df = spark.range(10).select(
        col("id").cast("string").alias("state_fips")
    )
    joined_df = tables.observations.join(
        broadcast_if_small(unknown_size_df), "state_fips"
    )
    assert "Broadcast" not in plan_of(joined_df)


def test_filter_does_not_duplicate_extract_parsing_expressions(
    spark, small_data, plan_of
):
    parsed_df = parse_extracts(Tables(spark, small_data).read("extract_files"))
    counts = [
        plan_of(df).count("regexp_extract_all")
        for df in (parsed_df, rejected_lines(parsed_df))
    ]
    assert counts[0] == counts[1]


def test_extracts_are_parsed_in_parallel(spark, small_data):
    parsed_df = parse_extracts(Tables(spark, small_data).read("extract_files"))
    assert parsed_df.select(spark_partition_id()).distinct().count() > 3


def test_incremental_extract_loads_preserve_partition_pruning(
    spark, medium_data, tmp_path, plan_of
):
    files_df = Tables(spark, medium_data).read("extract_files")
    target = ExtractTables(spark, tmp_path)
    for batch in (0, 1):
        target.load(files_df.filter(col("file_id") % 2 == batch))
    filtered_df = filter_observations(
        target.observations(), releases=[2020], tables=["DP04"], levels=["tract"]
    )
    plan = plan_of(filtered_df)
    partition_filters = re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
    assert all(value in partition_filters for value in ("2020", "DP04", "tract"))
    assert not re.search("Exchange hashpartitioning|Aggregate", plan)

    mtimes_before = get_file_mtimes(tmp_path)
    target.load(files_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_only_corrected_observations_are_sorted(spark, small_data, plan_of):
    tables = Tables(spark, small_data)
    plan = plan_of(upsert_corrections(tables.observations, tables.corrections))
    corrected_plan, unchanged_plan = re.split(r"\n   \+- ", plan)
    assert (
        "SortAggregate" in corrected_plan and "LeftSemi, BuildRight" in corrected_plan
    )
    assert "Sort" not in unchanged_plan and "LeftAnti, BuildRight" in unchanged_plan


@pytest.mark.parametrize(
    "name", ["burden_code_matches", "cost_burden_rows", "rent_burden_risk"]
)
def test_variable_code_filter_is_pushed_down(
    spark, small_data, plan_of, plans_run, name
):
    plans = "\n".join([plan_of(discover_jobs()[name](spark, small_data)), *plans_run])
    (scan,) = re.findall(r"FileScan.*observations\.parquet.*", plans)
    assert re.search(
        r"PushedFilters: .*In\(variable, \[[^\]]*DP04_0141P,DP04_0142P", scan
    )


def test_reader_filters_are_pushed_down(spark, small_data, plan_of):
    plan = plan_of(
        reading.read_county_observations(spark, small_data, release=2018, table="S1811")
    )
    assert "EqualTo(acs_year,2018)" in plan and "EqualTo(table_id,S1811)" in plan
    plan = plan_of(reading.read_catalog_entries(spark, small_data, 2018, ["acs5"]))
    assert "EqualTo(acs_year,2018)" in plan and "EqualTo(dataset,acs5)" in plan
    assert "observations" not in plan


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small_data, plan_of, plans_run, name
):
    plans = "\n".join([plan_of(REPORT_JOBS[name](spark, small_data)), *plans_run])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plans
    )
