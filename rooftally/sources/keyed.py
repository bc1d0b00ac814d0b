"""Primary-key tables whose upsert cost scales with the data a batch touches, not with table size.

Each commit has a manifest of the table's *segments*. A segment is the directory that one version
wrote for one partition, along with its key ranges. An upsert reads only the segments that may
contain its keys, and compaction rewrites only the small segments of a partition that has too many.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    isnull,
    lit,
    split,
    struct,
)
from pyspark.sql.types import IntegralType, StringType

from rooftally import files
from rooftally.functions.text import all_of
from rooftally.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    split_by_key_membership,
)
from rooftally.sources.versioned import (
    VERSION_COLUMN,
    VersionedTable,
    rebalance_by_partition,
    parse_version,
)
from rooftally.workspace import checkpoint


class Span(NamedTuple):
    """Min/max statistics for one key column. Both bounds are None if all values are null."""

    low: int | str | None
    high: int | str | None
    has_null: bool

    def meets(self, other: "Span") -> bool:
        """Return whether the ranges overlap or both contain nulls."""
        has_values = None not in (self.low, other.low)
        overlaps = has_values and self.low <= other.high and other.low <= self.high
        return overlaps or self.has_null and other.has_null


class Segment(NamedTuple):
    """Manifest entry for one data directory.

    ``spans`` holds its key ranges; ``superseded_by`` lists versions that replaced some of its rows.
    """

    version: int
    partition: str
    rows: int
    spans: list[Span]
    superseded_by: list[int]

    def meets(self, span_groups: Sequence[Sequence[Span]]) -> bool:
        """Return whether the segment's key ranges overlap any of the groups in every column."""
        return any(all(map(Span.meets, self.spans, spans)) for spans in span_groups)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, where an upsert writes only new or changed rows.

    On a key conflict, the row with the higher ``precedence`` is kept, with ties going to the later
    write, even across partitions. Conflicts are resolved at write time, and superseded rows are
    recorded as tombstones alongside the new version. Readers only need to exclude those rows, so
    predicate pushdown still applies. A partition is compacted once it has ``max_versions``
    segments; None disables compaction, so stored rows are never rewritten.
    """

    versions: VersionedTable
    key: Sequence[str]
    precedence: Sequence[str] = ()
    max_versions: int | None = 16

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._rows_in(self._segments()).to(self.versions.schema)

    def folders(self) -> list[str]:
        """Return the active data and tombstone directories. Others can be expired."""
        segments = self._segments()
        return [*map(self._folder_of, segments), *self._loser_lists(segments)]

    def upsert(self, df: DataFrame) -> None:
        """Idempotently insert or update the rows of ``df``, which must have unique keys."""
        if self.versions.folders():
            self.apply(self.changes(checkpoint(df)))
        else:
            self._commit(*self._stage(df))

    def look_up(self, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return current rows that may match ``keys_df`` on ``columns``, with their ``version``.

        Evaluates ``keys_df`` several times. Segments outside its key ranges are pruned before file
        listing, range filters are pushed down to the remaining scan, and only matches are kept.
        """
        partition_cols = [
            name for name in self.versions.partition_by if name in keys_df.columns
        ]
        span_indices = [i for i, name in enumerate(self._spanned) if name in columns]
        stats_cols = [self._spanned[i] for i in span_indices]
        span_groups = [
            _spans(stats)
            for stats in _collect_partition_stats(keys_df, partition_cols, stats_cols)
        ]
        segments = [
            segment
            for segment in self._segments()
            if segment._replace(spans=[segment.spans[i] for i in span_indices]).meets(
                span_groups
            )
        ]
        in_range = all_of(
            _build_pruning_filter(name, spans)
            for name, spans in zip(stats_cols, zip(*span_groups))
        )
        candidates = self._rows_in(segments, in_range)
        return (
            split_by_key_membership(candidates, keys_df, columns)[0]
            if segments
            else candidates
        )

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the inserts and updates in ``df``, each with the ``version`` it supersedes."""
        df = df.to(self.versions.schema)
        matching = self.look_up(df, self.key)
        existing = matching.select(
            *self.key, struct(*df.columns).alias("_held"), VERSION_COLUMN
        )
        is_changed = ~struct(*df.columns).eqNullSafe(col("_held"))
        new_rank, existing_rank = (
            struct(lit(0), *(col(f"{prefix}{name}") for name in self.precedence))
            for prefix in ("", "_held.")
        )
        joined = join_null_safe(df, existing, self.key, "left")
        return checkpoint(
            joined.filter(is_changed & (new_rank >= existing_rank)).drop("_held")
        )

    def apply(self, changes: DataFrame) -> None:
        """Commit the result of ``changes`` as a new version, unless it is empty."""
        superseded_versions = {
            row[VERSION_COLUMN]
            for row in changes.select(VERSION_COLUMN).distinct().collect()
        }
        if not superseded_versions:
            return
        version, new_segments = self._stage(changes)
        if superseded_versions != {None}:
            tombstones = changes.select(*self.key, VERSION_COLUMN).dropna(
                subset=[VERSION_COLUMN]
            )
            tombstones.write.parquet(self._loser_list(version))
        segments = self._segments()
        changed_spans = [segment.spans for segment in new_segments]
        for segment in segments:
            if segment.version in superseded_versions and segment.meets(changed_spans):
                segment.superseded_by.append(version)
        self._commit(version, segments + new_segments)
        self._compact(segments + new_segments)

    def _compact(self, segments: list[Segment]) -> None:
        """Compact partitions that have reached ``max_versions`` segments.

        Segments larger than all smaller ones combined are skipped, as long as two remain to merge.
        This limits write amplification: a row is normally rewritten only when its segment at least
        doubles in size, not every few batches.
        """
        segments_by_partition, to_compact = defaultdict(list), []
        for segment in sorted(segments, key=lambda segment: segment.rows):
            segments_by_partition[segment.partition].append(segment)
        for candidates in segments_by_partition.values():
            if self.max_versions and len(candidates) >= max(self.max_versions, 2):
                while len(candidates) > 2 and candidates[-1].rows > sum(
                    segment.rows for segment in candidates[:-1]
                ):
                    candidates.pop()
                to_compact += candidates
        if to_compact:
            version, compacted = self._stage(self._rows_in(to_compact))
            self._commit(
                version,
                [segment for segment in segments if segment not in to_compact]
                + compacted,
            )

    def _stage(self, df: DataFrame) -> tuple[int, list[Segment]]:
        """Stage ``df`` sorted by key, so key range filters can skip row groups in large files."""
        partition_cols = self.versions.partition_by
        sorted_df = rebalance_by_partition(df, partition_cols).sortWithinPartitions(
            *partition_cols, *self.key
        )
        version = self.versions.stage(sorted_df)
        depth = len(partition_cols)
        partition_path = array_join(
            F.slice(split("_metadata.file_path", "/"), -1 - depth, depth), "/"
        )
        staged_df = self.versions.read_version(version).withColumn(
            "_folder", partition_path
        )
        return version, [
            Segment(
                version, unquote(stats["_folder"]), stats["_rows"], _spans(stats), []
            )
            for stats in _collect_partition_stats(staged_df, ["_folder"], self._spanned)
        ]

    def _commit(self, version: int, segments: list[Segment]) -> None:
        files.write_text(
            self.versions.spark, self._listing(version), json.dumps(segments)
        )
        is_snapshot = all(segment.version == version for segment in segments)
        self.versions.commit(version, whole=is_snapshot)

    def _segments(self) -> list[Segment]:
        """Load the segments from the latest commit's manifest."""
        if not (version_paths := self.versions.folders()):
            return []
        manifest_json = files.read_text(
            self.versions.spark, self._listing(parse_version(version_paths[-1]))
        )
        segments = map(Segment._make, json.loads(manifest_json))
        return [
            segment._replace(spans=[*map(Span._make, segment.spans)])
            for segment in segments
        ]

    def _rows_in(
        self, segments: list[Segment], key_filter: Column | None = None
    ) -> DataFrame:
        """Read the rows of ``segments`` that match ``key_filter``, excluding superseded rows."""
        key_filter = lit(True) if key_filter is None else key_filter
        join_keys = [*self.key, VERSION_COLUMN]
        df = self.versions.read_folders([*map(self._folder_of, segments)]).filter(
            key_filter
        )
        if not (tombstone_paths := self._loser_lists(segments)):
            return df
        tombstones = self.versions.spark.read.schema(
            df.select(join_keys).schema
        ).parquet(*tombstone_paths)
        tombstones = broadcast_if_small(tombstones.filter(key_filter))
        return join_null_safe(df, tombstones, join_keys, "left_anti")

    @property
    def _spanned(self) -> list[str]:
        """Key columns with min/max statistics: those that Python and Spark sort identically."""
        schema = self.versions.schema
        supported_types = (IntegralType, StringType)
        return [
            name
            for name in self.key
            if isinstance(schema[name].dataType, supported_types)
        ]

    def _folder_of(self, segment: Segment) -> str:
        return f"{self.versions.folder(segment.version)}/{segment.partition}".rstrip(
            "/"
        )

    def _loser_lists(self, segments: list[Segment]) -> list[str]:
        versions = {
            version for segment in segments for version in segment.superseded_by
        }
        return [self._loser_list(version) for version in sorted(versions)]

    def _loser_list(self, version: int) -> str:
        return f"{self.versions.path}/superseded/{version}"

    def _listing(self, version: int) -> str:
        return f"{self.versions.path}/_segments/{version:010d}.json"


def _collect_partition_stats(
    df: DataFrame, partition_cols: Sequence[str], stats_cols: Sequence[str]
) -> list[Row]:
    """Collect each partition's row count (``_rows``) and ``stats_cols`` statistics (``_spans``)."""
    spans = (
        struct(F.min(name), F.max(name), bool_or(isnull(name))) for name in stats_cols
    )
    stats_df = df.groupBy(*partition_cols).agg(
        count("*").alias("_rows"), struct(*spans).alias("_spans")
    )
    return stats_df.filter("_rows > 0").collect()


def _spans(stats: Row) -> list[Span]:
    return [Span(*span) for span in stats["_spans"]]


def _build_pruning_filter(col_name: str, spans: Sequence[Span]) -> Column:
    """Build a predicate covering all ``spans`` that supports partition pruning and pushdown."""
    bounds = [
        bound for span in spans for bound in (span.low, span.high) if bound is not None
    ]
    in_range = col(col_name).between(min(bounds), max(bounds)) if bounds else lit(False)
    return (
        in_range | isnull(col_name)
        if any(span.has_null for span in spans)
        else in_range
    )
