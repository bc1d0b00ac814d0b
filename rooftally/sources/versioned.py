"""Versioned Parquet tables that can be rewritten while they are being read.

Each write goes to a new ``version=<n>`` directory and becomes visible only once its commit marker
exists in ``_commits``. Nothing is overwritten or deleted, so a job can read the table it replaces,
a failed write leaves the previous contents intact, and a restart needs no cleanup. Concurrent
writers to the same table are not supported.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftally import files, schemas

logger = logging.getLogger(__name__)

VERSION_COLUMN = "version"
_SNAPSHOT = "whole"
_DELTA = "addition"


@dataclass(frozen=True)
class VersionedTable:
    """A table consisting of its latest snapshot and the deltas committed since."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the committed rows, or an empty DataFrame if there are no commits."""
        return self.read_folders(self.folders()).to(self.schema)

    def read_version(self, version: int) -> DataFrame:
        """Read all rows written by ``version``, even if it has since been superseded."""
        return self.read_folders([self.folder(version)])

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self.commit(self.stage(df))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.commit(self.stage(df), whole=False)

    def stage(self, df: DataFrame) -> int:
        """Write ``df`` as an uncommitted version and return the version number."""
        names = files.list_names(self.spark, self.path)
        existing_versions = [
            parse_version(name)
            for name in names
            if name.startswith(f"{VERSION_COLUMN}=")
        ]
        version = max(existing_versions, default=0) + 1
        writer = df.to(self.schema).write.partitionBy(*self.partition_by)
        writer.parquet(self.folder(version))
        return version

    def commit(self, version: int, whole: bool = True) -> None:
        """Commit a staged version as a full snapshot if ``whole`` is true, otherwise as a delta."""
        commit_type = _SNAPSHOT if whole else _DELTA
        files.create_marker(
            self.spark, f"{self.path}/_commits/{version:010d}.{commit_type}"
        )
        logger.info("Committed %s", self.folder(version))

    def folders(self) -> list[str]:
        """Return the active version directories, oldest first. Others can be expired."""
        active_paths: list[str] = []
        for marker in files.list_names(self.spark, f"{self.path}/_commits"):
            version, _, commit_type = marker.partition(".")
            if commit_type == _SNAPSHOT:
                active_paths = [self.folder(int(version))]
            elif commit_type == _DELTA:
                active_paths.append(self.folder(int(version)))
        return active_paths

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given table directories, including the ``version`` partition column."""
        schema = schemas.schema(self.schema, **{VERSION_COLUMN: schemas.LONG})
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def folder(self, version: int) -> str:
        """Return the data directory for ``version``."""
        return f"{self.path}/{VERSION_COLUMN}={version}"


def parse_version(path: str) -> int:
    """Parse the version number from a path ending in ``version=<n>``."""
    return int(path.rpartition("=")[2])


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by output partition; large partitions are still split across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df
