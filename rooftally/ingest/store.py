"""Deduplicated observation storage, partitioned by release, table and geography level."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from rooftally import files
from rooftally.operators.joins import join_null_safe
from rooftally.operators.shuffles import (
    OBSERVATIONS_PER_TASK,
    bundle_observations,
    estimate_num_tasks,
    unbundle_observations,
)
from rooftally.schemas import OBSERVATIONS
from rooftally.sources.versioned import VersionedTable

PARTITION_COLUMNS = ("acs_year", "table_id", "geo_level")


@dataclass(frozen=True)
class ObservationStore:
    """Observations stored to allow partition pruning on release, table or geography level."""

    spark: SparkSession
    path: str

    def load(self, observations: DataFrame) -> None:
        """Overwrite the releases present in ``observations``, leaving other releases untouched."""
        self._versions().append(
            _deduplicate_and_repartition(observations.select(*OBSERVATIONS.names))
        )

    def read(self) -> DataFrame:
        """Read the latest loaded version of each release."""
        versions = self._versions()
        latest_paths = {
            release: f"{folder}/{release}"
            for folder in versions.folders()
            for release in files.list_names(self.spark, folder)
            if release.startswith("acs_year=")
        }
        return versions.read_folders(list(latest_paths.values())).to(OBSERVATIONS)

    def _versions(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, OBSERVATIONS, PARTITION_COLUMNS)


def describe_partitions(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return summary statistics for each stored partition, including the duplicates dropped."""
    geography_stats = stored.groupBy(*PARTITION_COLUMNS, "geoid").agg(
        count("*").alias("rows"), count_if(col("estimate").isNull()).alias("nulls")
    )
    partition_stats = geography_stats.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows").alias("stored_rows"),
        count("*").alias("geographies"),
        F.sum("nulls").alias("null_estimates"),
        F.min("geoid").alias("first_geoid"),
    )
    return (
        partition_stats.join(
            fetched.groupBy(*PARTITION_COLUMNS).count(), list(PARTITION_COLUMNS)
        )
        .withColumn("repeats_dropped", col("count") - col("stored_rows"))
        .drop("count")
    )


def _deduplicate_and_repartition(observations: DataFrame) -> DataFrame:
    """Deduplicate and cluster rows by output partition in a single shuffle of bundled rows.

    Each output partition gets a contiguous range of row offsets, and the total is split evenly across
    tasks. Each task therefore writes to few partitions, and a large partition is spread over several
    tasks by a hash of ``geoid``.
    """
    num_tasks = estimate_num_tasks(observations, rows_per_task=OBSERVATIONS_PER_TASK)
    partition_sizes = observations.groupBy(*PARTITION_COLUMNS).count()
    partition_ranges = partition_sizes.withColumns(
        {
            "start": F.sum("count").over(Window.orderBy(*PARTITION_COLUMNS))
            - col("count"),
            "total": F.sum("count").over(Window.partitionBy()),
        }
    )
    task_id = expr(
        f"int((start + pmod(xxhash64(geoid), count)) * {num_tasks} div total)"
    )
    bundles = (
        join_null_safe(
            bundle_observations(observations),
            broadcast(partition_ranges),
            PARTITION_COLUMNS,
        )
        .select(*observations.columns, task_id.alias("task"))
        .repartitionById(num_tasks, "task")
    )
    return unbundle_observations(bundles, observations.columns)
