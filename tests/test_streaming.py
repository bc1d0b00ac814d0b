"""Streaming results match batch results despite out-of-order data, duplicates, restarts and crashes."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rooftally.crosscheck import render_sql
from rooftally.indicators.definitions import COST_BURDEN_BY_TENURE, TOTAL_HOUSING_UNITS
from rooftally.ingest.csv_extracts import ExtractTables
from rooftally.plans.publish import PublishedTables
from rooftally.plans.refresh import Refresher
from rooftally.schemas import INPUT_SCHEMAS, OBSERVATIONS
from rooftally.sources.tables import Tables
from rooftally.sources.versioned import VersionedTable
from rooftally.streaming import corrections, deliveries, jobs
from rooftally.streaming.running import catch_up, read_stream
from tests.builders import (
    timestamp_at,
    make_correction,
    county,
    history,
    collect_tuples,
    make_tables,
    get_file_mtimes,
    read_stored_rows,
    tract,
    write_rows,
)
from tests.comparison import assert_matches_sql


def extracts(stream, tables, folder):
    target = ExtractTables(tables.spark, folder)
    result_readers = {
        "ingest_extract_files": target.observations,
        "extract_rejects": target.rejected.read,
    }
    return deliveries.load_extracts(stream, target), result_readers


def indicators(stream, tables, folder):
    target = PublishedTables(tables.spark, folder)
    writer = deliveries.refresh_continuously(stream, tables, target, 2019)
    return writer, {"refresh_all": target.rows}


def tract_values(stream, tables, folder):
    def read_result():
        return deliveries.read_tract_values(tables.spark, folder)

    writer = deliveries.append_tract_values(stream, tables.history, folder)
    return writer, {"stream_tract_history": read_result}


def readiness(stream, tables, folder):
    table = deliveries.get_readiness_table(tables.spark, folder)
    return deliveries.track_readiness(stream, folder), {
        "stream_release_readiness": table.read
    }


def current_values(stream, tables, folder):
    read_result = corrections.get_current_value_table(tables.spark, folder).read
    return corrections.track_current_values(stream, folder), {
        "stream_latest_corrections": read_result
    }


def activity(stream, tables, folder):
    table = corrections.get_activity_table(tables.spark, folder)
    return corrections.count_activity(stream, folder), {
        "stream_correction_activity": table.read
    }


def alerts(stream, tables, folder):
    writer = corrections.write_alerts(stream, tables.observations, folder)
    return writer, {
        "stream_revision_alerts": corrections.get_alert_table(tables.spark, folder).read
    }


INPUT_TABLE_BY_JOB = {
    extracts: "extract_files",
    indicators: "observations",
    tract_values: "observations",
    readiness: "observations",
    current_values: "corrections",
    activity: "corrections",
    alerts: "corrections",
}


@pytest.mark.parametrize("job", INPUT_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_stream_matches_batch_after_out_of_order_data_and_crash(
    spark, messy_data, tmp_path, monkeypatch, job
):
    tables = Tables(spark, messy_data)
    landing_dir = tmp_path / "landing"
    rows = pq.read_table(tables.path(INPUT_TABLE_BY_JOB[job]))
    arrival_order = random.Random(3).sample(range(len(rows)), len(rows))
    landing_dir.mkdir()
    stream = read_stream(
        spark,
        str(landing_dir),
        INPUT_SCHEMAS[INPUT_TABLE_BY_JOB[job]],
        files_per_batch=1,
    )
    writer, result_readers = job(stream, tables, str(tmp_path / "output"))

    pq.write_table(rows.take(arrival_order[0::3]), landing_dir / "first.parquet")
    catch_up(writer)

    original_commit = VersionedTable.commit

    def commit_and_crash(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        raise OSError("power cut")

    pq.write_table(rows.take(arrival_order[1::3]), landing_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", commit_and_crash)
        catch_up(writer)

    pq.write_table(
        rows.take(arrival_order[2::3] + arrival_order[::5]),
        landing_dir / "third_with_repeats.parquet",
    )
    catch_up(writer)
    for query_name, read_result in result_readers.items():
        assert_matches_sql(read_result(), render_sql(query_name), messy_data)


def test_stream_retracts_partial_sum_without_rewriting_other_tables(spark, tmp_path):
    target = PublishedTables(spark, str(tmp_path / "output"))
    landing_dir = tmp_path / "landing"
    write_rows(
        landing_dir / "first.parquet", "observations", [county("DP04_0141P", 30)]
    )
    stream = read_stream(spark, str(landing_dir), OBSERVATIONS)
    writer = deliveries.refresh_continuously(
        stream, make_tables(spark, tmp_path), target, 2019
    )
    mtimes_before = get_file_mtimes(target.table(TOTAL_HOUSING_UNITS).path)
    catch_up(writer)
    assert collect_tuples(
        target.table(COST_BURDEN_BY_TENURE).read().select("Percentage")
    ) == [(30,)]

    write_rows(
        landing_dir / "second.parquet", "observations", [county("DP04_0142P", None)]
    )
    catch_up(writer)
    assert collect_tuples(
        target.table(COST_BURDEN_BY_TENURE).read().select("Percentage")
    ) == [(None,)]
    assert (
        get_file_mtimes(target.table(TOTAL_HOUSING_UNITS).path) == mtimes_before != {}
    )


def test_stream_preserves_published_rows_and_ignores_duplicates(spark, tmp_path):
    rows = [county("B25001_001", year, acs_year=year) for year in (2017, 2018, 2019)]
    source = make_tables(spark, tmp_path, observations=rows)
    landing_dir = tmp_path / "landing"
    target = PublishedTables(spark, str(tmp_path / "output"))
    table = target.table(TOTAL_HOUSING_UNITS)

    def run_stream(release):
        stream = read_stream(spark, str(landing_dir), OBSERVATIONS)
        catch_up(deliveries.refresh_continuously(stream, source, target, release))

    Refresher(source, target, [TOTAL_HOUSING_UNITS]).refresh(2017, preview=False)
    write_rows(landing_dir / "first.parquet", "observations", rows)
    run_stream(2018)
    run_stream(2019)
    assert [row[-1] for row in read_stored_rows(table)] == [2019, 2018, 2017]

    mtimes_before = get_file_mtimes(table.path)
    write_rows(landing_dir / "repeated.parquet", "observations", rows)
    run_stream(2019)
    assert get_file_mtimes(table.path) == mtimes_before


def test_micro_batch_rewrites_other_periods_without_join_or_aggregation(
    spark, tmp_path, plans_run
):
    periods = ["2014-2018", None, "2016-2020", "2015-2019"]
    history_rows = history(
        TOTAL_HOUSING_UNITS.name, *({"period": p, "measure_1": 1} for p in periods)
    )
    source = make_tables(spark, tmp_path, indicator_history=history_rows)
    target = PublishedTables(spark, str(tmp_path / "output"))
    landing_dir = tmp_path / "landing"
    write_rows(landing_dir / "first.parquet", "observations", [county("B25001_001", 2)])
    stream = read_stream(spark, str(landing_dir), OBSERVATIONS)
    writer = deliveries.refresh_continuously(stream, source, target, 2019)
    plans_run.clear()
    catch_up(writer)

    def has_full_table_scan(plan):
        scans = re.findall(r"FileScan.*Total Units.*", plan)
        return any("EqualTo(Year,2015-2019)" not in scan for scan in scans)

    (plan,) = filter(has_full_table_scan, plans_run)
    assert plan.count("Exchange") == 1 and not re.search("Join|Aggregate", plan)
    assert [row[1:] for row in read_stored_rows(target.table(TOTAL_HOUSING_UNITS))] == [
        ("2016-2020", 1),
        ("2015-2019", 2),
        ("2015-2019", 1),
        ("2014-2018", 1),
        (None, 1),
    ]


def test_micro_batch_pushes_filters_down_to_static_tables(spark, tmp_path, plans_run):
    rent_row = tract(1, "DP04_0134", 700, acs_year=2017)
    correction_rows = [make_correction(1, 0, rent_row | {"estimate": 900})]
    folder = make_tables(
        spark, tmp_path, observations=[rent_row], corrections=correction_rows
    ).folder
    assert jobs.stream_revision_alerts(spark, folder).count() == 1
    (scan,) = re.findall(r"FileScan.*observations\.parquet.*", plans_run[-1])
    assert "EqualTo(acs_year,2017)" in scan and "EqualTo(table_id,DP04)" in scan

    assert jobs.stream_tract_history(spark, folder).count() == 1
    assert (
        "EqualTo(period,2013-2017)" in plans_run[-1]
        and "LeftSemi, BuildRight" in plans_run[-1]
    )


def test_activity_groups_by_utc_date_regardless_of_session_time_zone(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    correction_rows = [
        make_correction(1, 23, county("A_1", None)) | {"received_at": timestamp_at(47)},
        make_correction(2, 23, county("A_2", 1))
        | {"received_at": timestamp_at(47.001)},
    ]
    folder = make_tables(spark, tmp_path, corrections=correction_rows).folder
    activity_df = jobs.stream_correction_activity(spark, folder)
    assert collect_tuples(activity_df) == [
        (timestamp_at(0).date(), "01", "A", 2, 1, 1, 1)
    ]
