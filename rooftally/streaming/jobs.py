"""Streaming jobs that use a table in ``data_dir`` as their file source.

Each job writes to a new path in the shared directory, processes all available data, and returns the
contents of its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.schemas import INPUT_SCHEMAS
from rooftally.sources.tables import Tables
from rooftally.streaming import corrections, deliveries
from rooftally.streaming.running import catch_up, read_stream
from rooftally.workspace import new_output_path


def stream_tract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append tract map values to history as observations arrive, without writing duplicates."""
    tables = Tables(spark, data_dir)
    output_dir = new_output_path(spark, "tract-history")
    catch_up(
        deliveries.append_tract_values(
            _read_input_stream(tables, "observations"), tables.history, output_dir
        )
    )
    return deliveries.read_tract_values(spark, output_dir)


def stream_release_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which counties have received all the data required for a refresh."""
    tables = Tables(spark, data_dir)
    output_dir = new_output_path(spark, "readiness")
    catch_up(
        deliveries.track_readiness(
            _read_input_stream(tables, "observations"), output_dir
        )
    )
    return deliveries.get_readiness_table(spark, output_dir).read()


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current value of every corrected estimate from the out-of-order feed."""
    tables = Tables(spark, data_dir)
    output_dir = new_output_path(spark, "current-values")
    catch_up(
        corrections.track_current_values(
            _read_input_stream(tables, "corrections"), output_dir
        )
    )
    return corrections.get_current_value_table(spark, output_dir).read()


def stream_correction_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections per day, state and table to identify when dashboards need a rerun."""
    tables = Tables(spark, data_dir)
    output_dir = new_output_path(spark, "activity")
    catch_up(
        corrections.count_activity(
            _read_input_stream(tables, "corrections"), output_dir
        )
    )
    return corrections.get_activity_table(spark, output_dir).read()


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert when a correction withdraws an estimate or changes it by more than its margin of error."""
    tables = Tables(spark, data_dir)
    output_dir = new_output_path(spark, "alerts")
    catch_up(
        corrections.write_alerts(
            _read_input_stream(tables, "corrections"), tables.observations, output_dir
        )
    )
    return corrections.get_alert_table(spark, output_dir).read()


def _read_input_stream(tables: Tables, table_name: str) -> DataFrame:
    return read_stream(tables.spark, tables.path(table_name), INPUT_SCHEMAS[table_name])
