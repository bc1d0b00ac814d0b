"""Ingestion jobs for the tables in ``data_dir``.

Jobs that write output use a new path in the shared directory on each run and return the data read
back from it.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.codes import CURRENT_RELEASE
from rooftally.ingest.channels import compute_ingest_progress
from rooftally.ingest.corrections import (
    get_corrected_table,
    upsert_corrections,
    build_version_history,
)
from rooftally.ingest.csv_extracts import ExtractTables, parse_extracts, rejected_lines
from rooftally.ingest.responses import ResponseTables
from rooftally.ingest.sheets import import_sheets
from rooftally.ingest.store import ObservationStore, describe_partitions
from rooftally.sources.extracts import filter_observations
from rooftally.sources.tables import Tables
from rooftally.workspace import new_output_path


def ingest_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV extracts as typed observations, keeping the latest fetch per key."""
    target = ExtractTables(spark, new_output_path(spark, "extracts"))
    target.load(Tables(spark, data_dir).read("extract_files"))
    return target.observations()


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine extract files and lines that fail validation so they can be refetched."""
    quarantine = ExtractTables(spark, new_output_path(spark, "extracts")).rejected
    quarantine.upsert(
        rejected_lines(parse_extracts(Tables(spark, data_dir).read("extract_files")))
    )
    return quarantine.read()


def decode_survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored statistics API responses from wide JSON into long-format observations."""
    target = ResponseTables(spark, new_output_path(spark, "responses"))
    target.rebuild(Tables(spark, data_dir).read("survey_responses"))
    return target.decoded.read().drop("fetched_at")


def delivery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a new release's completeness relative to the prior release's geographies."""
    tables = Tables(spark, data_dir)
    return compute_ingest_progress(
        tables.read("extract_files"), tables.responses, tables.observations
    )


def import_sheet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import spreadsheet history as typed rows and report each row's validation status."""
    return import_sheets(
        Tables(spark, data_dir).read("sheet_rows"), new_output_path(spark, "sheets")
    )


def build_observation_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact raw fetches into a store, reload the current release and summarize the partitions."""
    raw_df = Tables(spark, data_dir).observations
    store = ObservationStore(spark, new_output_path(spark, "observations"))
    store.load(raw_df)
    store.load(filter_observations(raw_df, releases=[CURRENT_RELEASE]))
    return describe_partitions(store.read(), raw_df)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the publisher's corrections and late-arriving estimates into the observation table."""
    tables = Tables(spark, data_dir)
    corrected_table = get_corrected_table(spark, new_output_path(spark, "corrected"))
    corrected_table.replace(upsert_corrections(tables.observations, tables.corrections))
    return corrected_table.read().drop("issued_at")


def estimate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corrected estimate's version history, for auditing changes to published values."""
    tables = Tables(spark, data_dir)
    return build_version_history(tables.observations, tables.corrections)
