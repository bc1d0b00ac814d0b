"""Shared storage for checkpoints and job output that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rooftally.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rooftally-"))
    return configured_dir or sc.getCheckpointDir()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for the output of one run."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a ``new_output_path`` for temporary tables and delete it on exit."""
    scratch_dir = new_output_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and truncate the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary ``checkpoint`` of ``rows`` and delete its files on exit."""
    checkpointed_df = checkpoint(rows)
    checkpoint_dir = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    try:
        yield checkpointed_df
    finally:
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, checkpoint_dir)
        fs.delete(hadoop_path, True)
