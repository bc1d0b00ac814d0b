"""Check that upserts match a reference dict and access only the affected partitions."""

import random
import re
from pathlib import Path

import pytest

from rooftally import schemas
from rooftally.ingest.csv_extracts import ExtractTables
from rooftally.schemas import INPUT_SCHEMAS, INT, LONG, OBSERVATIONS, TEXT
from rooftally.sources.keyed import KeyedTable
from rooftally.sources.versioned import VersionedTable
from rooftally.streaming.deliveries import append_tract_values, read_tract_values
from rooftally.streaming.running import catch_up, read_stream
from tests.builders import (
    collect_row_counts,
    make_extract_file,
    collect_tuples,
    make_tables,
    get_file_mtimes,
    tract,
    write_rows,
)

SCHEMA = schemas.schema(year=INT, code=TEXT, shelf=TEXT, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path / "a table"), SCHEMA, ["year", "shelf"]
    )
    return KeyedTable(versioned_table, ["year", "code"], ["value"], max_versions=3)


@pytest.fixture
def upsert(spark, table):
    return lambda *rows: table.upsert(spark.createDataFrame(rows, SCHEMA))


@pytest.fixture
def looked_at(monkeypatch):
    """Return a list that records the partition directories scanned by each key lookup."""
    scanned_partitions = []
    original_look_up = KeyedTable.look_up

    def spy_look_up(table, keys_df, columns):
        result_df = original_look_up(table, keys_df, columns)
        scanned_partitions.extend(
            re.findall(r"/version=(.*)/part-", "\n".join(result_df.inputFiles()))
        )
        return result_df

    monkeypatch.setattr(KeyedTable, "look_up", spy_look_up)
    return scanned_partitions


def get_active_partitions(table):
    return sorted(re.findall(r"/version=\d+/(.*)", "\n".join(table.folders())))


def test_random_upserts_match_reference_dict(table, upsert):
    rng, expected = random.Random(4), {}
    keys = [
        (year, code)
        for year in (2018, 2019, None)
        for code in ("", "a", "é", "😀", None)
    ]
    for _ in range(7):
        partition_values = ["a/b 100%", "c", None]
        rows = [
            (*key, rng.choice(partition_values), rng.randrange(9))
            for key in rng.sample(keys, 6)
        ]
        upsert(*rows)
        expected |= {
            row[:2]: row for row in rows if row[3] >= expected.get(row[:2], row)[3]
        }
        assert collect_row_counts(table.read()) == dict.fromkeys(expected.values(), 1)


def test_compaction_skips_other_partitions_and_large_segments(table, upsert):
    upsert((2018, "a", "x", 0), *((2019, f"c{n}", "x", 0) for n in range(20)))
    mtimes_before = {path: get_file_mtimes(path) for path in table.folders()}
    for value in range(1, 4):
        upsert((2019, "c0", "x", value), (2019, f"new{value}", "x", value))

    assert get_active_partitions(table) == [
        "year=2018/shelf=x",
        *["year=2019/shelf=x"] * 2,
    ]
    assert (
        mtimes_before.items()
        <= {path: get_file_mtimes(path) for path in table.folders()}.items()
    )
    assert len([*Path(table.versions.path).glob("version=*/year=2018")]) == 1
    values = dict(collect_tuples(table.read().select("code", "value")))
    assert table.read().count() == len(values) == 24 and values["c0"] == 3


def test_crash_before_compaction_commit_does_not_lose_data(table, upsert, monkeypatch):
    original_commit = VersionedTable.commit

    def fail_fourth_commit(versioned_table, version, **kwargs):
        if version == 4:
            raise OSError("power cut")
        original_commit(versioned_table, version, **kwargs)

    monkeypatch.setattr(VersionedTable, "commit", fail_fourth_commit)
    with pytest.raises(OSError):
        for value in range(3):
            upsert((2019, "a", "x", value))
    assert collect_tuples(table.read()) == [(2019, "a", "x", 2)]
    upsert((2019, "a", "x", 3))
    assert (
        collect_tuples(table.read()) == [(2019, "a", "x", 3)]
        and len(table.folders()) == 1
    )


def test_incremental_extract_load_prunes_partitions_by_release_and_table(
    spark, tmp_path, looked_at, plans_run
):
    def load_extracts(*extract_specs):
        files = [
            make_extract_file(
                n,
                f"GEOID,NAME,variable,estimate,moe\n{geoid},Oak,{code},{n},",
                **overrides,
            )
            for n, geoid, code, overrides in extract_specs
        ]
        looked_at.clear()
        target.load(spark.createDataFrame(files, INPUT_SCHEMAS["extract_files"]))

    target = ExtractTables(spark, str(tmp_path))
    profile_overrides = {"table_id": "DP04"}
    load_extracts(
        (1, "01001", "B25001_001", {"year_text": "2019"}),
        (2, "01001", "B25001_001", {}),
        (3, "01001", "DP04_0089", profile_overrides),
    )
    load_extracts((4, "02001", "B25001_001", {}))
    assert looked_at == []

    # An extract with the wrong table_id still matches the existing row in the correct partition.
    load_extracts((5, "01001", "B25001_001", profile_overrides))
    assert looked_at == ["1/acs_year=2020/table_id=B25001/geo_level=county"]
    (scan,) = re.findall(r"FileScan.*", "\n".join(plans_run))
    assert re.search(r"PartitionFilters: \[[^\]]*acs_year#\d+ >= 2020", scan)
    assert "GreaterThanOrEqual(geoid,01001)" in scan
    assert sorted(row.file_id for row in target.observations().collect()) == [
        1,
        3,
        4,
        5,
    ]


def test_tract_value_stream_prunes_partitions_by_period(spark, tmp_path, looked_at):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    codes = ("DP04_0089", "DP04_0134")
    years = (2018, 2019)
    rows = [tract(1, code, 700, acs_year=year) for code in codes for year in years]
    write_rows(landing_dir / "first.parquet", "observations", rows)
    stream_df = read_stream(spark, str(landing_dir), OBSERVATIONS)
    writer = append_tract_values(
        stream_df, make_tables(spark, tmp_path).history, output_dir
    )
    catch_up(writer)
    mtimes_before = get_file_mtimes(f"{output_dir}/tract_values")

    write_rows(
        landing_dir / "second.parquet",
        "observations",
        [rows[-1], tract(2, "DP04_0134", 9)],
    )
    catch_up(writer)
    assert looked_at == ["1/indicator=median_gross_rent_by_tract/period=2015-2019"]
    assert read_tract_values(spark, output_dir).count() == 5
    assert (
        mtimes_before.items() <= get_file_mtimes(f"{output_dir}/tract_values").items()
    )
