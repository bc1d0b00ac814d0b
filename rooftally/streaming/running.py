"""Helpers for reading file streams, creating stream writers and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rooftally import files
from rooftally.sources.keyed import KeyedTable

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a crash.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path`` with an explicit schema."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


def create_checkpointed_writer(
    stream_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Create a writer that checkpoints its progress and state under ``output_dir``."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )


def for_each_batch(
    stream_df: DataFrame, output_dir: str, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch. The last batch may be replayed after a crash."""
    return create_checkpointed_writer(stream_df, output_dir).foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def create_upsert_writer(
    aggregate_df: DataFrame, output_dir: str, table: KeyedTable
) -> DataStreamWriter:
    """Create a writer that upserts only the changed rows of a streaming aggregate into ``table``."""
    return for_each_batch(aggregate_df, output_dir, table.upsert).outputMode("update")


def catch_up(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
