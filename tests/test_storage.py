"""Tests for versioned tables, input file formats and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from rooftally import files, schemas
from rooftally.sources.keyed import KeyedTable
from rooftally.sources.tables import Tables, read_observations
from rooftally.sources.versioned import VersionedTable
from rooftally.workspace import checkpoint, new_output_path, get_shared_dir
from tests.builders import collect_row_counts, collect_tuples, get_file_mtimes

SCHEMA = schemas.schema(code=schemas.TEXT, value=schemas.LONG)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), SCHEMA, ["code"])


def make_single_row_df(spark, code, value):
    return spark.sql("SELECT ? AS code, ? AS value", [code, value])


def test_replace_from_same_table_preserves_reader_snapshot(spark, table):
    assert table.read().isEmpty()
    table.replace(make_single_row_df(spark, "01", 1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert collect_tuples(snapshot_df) == [("01", 1)]
    assert collect_tuples(table.read()) == [("01", 2)]


def test_failed_and_uncommitted_writes_are_not_visible(spark, table):
    table.replace(make_single_row_df(spark, "01", 1))
    failing_df = spark.range(100).selectExpr(
        "'02' code", "if(id < 99, id, raise_error('no')) value"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df)
    table.stage(make_single_row_df(spark, "03", 3))
    assert collect_tuples(table.read()) == [("01", 1)]

    table.append(make_single_row_df(spark, "04", 4))
    assert sorted(collect_tuples(table.read())) == [("01", 1), ("04", 4)]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "notes" / "area.json")
    files.write_text(spark, path, "Zélal")
    with pytest.raises(FileExistsError):
        files.write_text(spark, path, "other")
    assert files.read_text(spark, path) == "Zélal"


def test_compaction_preserves_upserts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    keyed_table = KeyedTable(table, ["code"], max_versions=3)
    for code, value in [
        ("a", 9),
        ("b", 1),
        ("a", 2),
        ("b", None),
        (None, 5),
        (None, 4),
    ]:
        keyed_table.upsert(make_single_row_df(spark, code, value))
    assert collect_row_counts(keyed_table.read()) == {
        ("a", 2): 1,
        ("b", None): 1,
        (None, 4): 1,
    }
    assert len(table.folders()) < 3


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_read_observations_preserves_types_in_every_format(
    spark, small_data, tmp_path, file_format
):
    df = Tables(spark, small_data).observations.filter("table_id = 'B25001'")
    writer = df.write.format(file_format).options(header=True, escape='"')
    writer.partitionBy("state_fips").save(str(tmp_path / "rows"))
    assert collect_row_counts(
        read_observations(spark, str(tmp_path / "rows"), file_format)
    ) == collect_row_counts(df)


def test_checkpoints_and_output_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    assert checkpoint(spark.range(3)).count() == 3
    assert len(get_file_mtimes(checkpoint_dir)) > len(mtimes_before)
    assert new_output_path(spark, "test").startswith(checkpoint_dir)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
