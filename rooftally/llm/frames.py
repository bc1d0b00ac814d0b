"""DataFrame helpers shared by several operators. All use Spark SQL, with no Python UDFs."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, to_json

from rooftally.operators.ranking import SLICE_COLUMN, checkpoint_sorted_slices
from rooftally.workspace import checkpoint, new_output_path, scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

# Makes Spark delete shuffle files when an action ends instead of at a later garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return checkpoint(df.select("*"))


def materialize_partitioned(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Materialize ``df`` partitioned by ``key``, so joins on it shuffle only the other side."""
    # Disable AQE: the checkpoint of an adaptive plan does not preserve its output partitioning.
    with _temporary_conf(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(
            df.repartition(num_partitions, key).sortWithinPartitions(key)
        )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table, which is smaller, columnar and of known size.

    A checkpoint inherits the size estimate of its plan. In iterative joins that estimate grows
    until query planning takes longer than execution.
    """
    return _write_and_reload(df, new_output_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``stored`` that writes temporary tables, deleted on context exit."""
    with scratch_folder(spark, purpose) as scratch_dir:
        table_ids = itertools.count()
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{next(table_ids)}")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``.

    Among duplicates, keep the row with the greatest ``content_col``, breaking ties by the greatest
    JSON representation. If there are no duplicates, only the keys are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    # Spark keeps only the top row per key in each task before shuffling for this window.
    dedup_window = Window.partitionBy(key).orderBy(
        col("row")[content_col].desc(), to_json("row").desc()
    )
    ranked_df = wrap_in_struct(df, key).withColumn(
        "place", row_number().over(dedup_window)
    )
    return ranked_df.filter("place = 1").select("row.*")


def wrap_in_struct(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select ``key`` and nest all columns in the struct ``row`` to avoid name collisions."""
    return df.select(key, struct("*").alias("row"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as UTF-8 bytes, treating null text as empty."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long"), text_bytes(col("text")).alias("text")
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate documents with ``deduplicate_by_key``, then apply ``select_id_and_text``."""
    return select_id_and_text(deduplicate_by_key(docs.select("doc_id", "text")))


def text_bytes(text: Column) -> Column:
    """Encode ``text`` as UTF-8 bytes, mapping null to empty bytes."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few megabytes, unless a limit is already configured.

    By default a batch of texts can reach 64 MB, and each task holds several copies of it off-heap.
    This setting does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def estimate_num_partitions(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return ``ceil(total_size / size_per_task)``, but at least the shuffle partition count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // size_per_task),
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    name: str,
    *,
    order: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``, the sum of ``value`` over preceding rows of the same non-null ``group``.

    A plain window would send an entire group to one task. Instead, the sorted rows are split into
    slices of similar size, and only the per-slice totals are accumulated across slices. ``order``
    must have no ties.
    """
    sliced_df = checkpoint_sorted_slices(df.orderBy(*group, *order))
    totals_df = sliced_df.groupBy(*group, SLICE_COLUMN).agg(
        F.sum(value).alias("_total")
    )
    slice_offset = F.sum("_total").over(
        Window.partitionBy(*group).orderBy(SLICE_COLUMN)
    ) - col("_total")
    local_sum = (
        F.sum(value).over(Window.partitionBy(*group, SLICE_COLUMN).orderBy(*order))
        - value
    )
    return (
        sliced_df.join(
            totals_df.withColumn("_carried", slice_offset), [*group, SLICE_COLUMN]
        )
        .withColumn(name, col("_carried") + local_sum)
        .select(*df.columns, name)
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
