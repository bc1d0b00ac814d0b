"""Pipelines that update the published tables: yearly refresh, catch-up and backfill.

Each defaults to a dry run and writes nothing unless it is called with ``preview=False``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from rooftally import files
from rooftally.functions.literals import is_one_of
from rooftally.functions.periods import period_label
from rooftally.indicators.definitions import INDICATORS
from rooftally.indicators.spec import Indicator, belongs_to_indicators
from rooftally.operators.joins import broadcast_if_few
from rooftally.operators.shuffles import estimate_num_tasks
from rooftally.plans.derive import (
    count_by_indicator,
    derive_indicators,
    cross_join_indicators,
    shown_as,
    with_geography,
)
from rooftally.plans.merge import merge_history, to_merged_layout
from rooftally.plans.publish import PublishedTables
from rooftally.plans.staging import filed_by_indicator, to_sorted_display_table
from rooftally.sources.extracts import Area, filter_observations, get_distinct_releases
from rooftally.sources.tables import Tables, validate_geoid_type
from rooftally.workspace import scratch_checkpoint, scratch_folder

_GROWTH_SCHEMA = "acs_year int, indicator string, published_rows long, added_rows long"


@dataclass(frozen=True)
class RefreshResult:
    """The rows that a run published, or would publish in the case of a preview."""

    merged: DataFrame
    indicators: Sequence[Indicator]

    @property
    def published_counts(self) -> dict[str, int]:
        """The number of rows in each indicator's table."""
        return dict(self.changes().select("indicator", "merged_rows").collect())

    def table(self, indicator: Indicator) -> DataFrame:
        """Return one indicator's merged table with display headers, in dashboard order."""
        return to_sorted_display_table(self.merged, indicator)

    def changes(self) -> DataFrame:
        """Count stored, merged, added and dropped rows per indicator, including empty ones."""
        counts = count_by_indicator(
            self.merged,
            self.indicators,
            stored_rows=F.sum("stored_copies"),
            merged_rows=count("*"),
            added_rows=count_if("is_added"),
        )
        return counts.withColumn(
            "dropped_rows", expr("stored_rows + added_rows - merged_rows")
        )

    def growth(self, releases: DataFrame) -> DataFrame:
        """Return total and added row counts per indicator and ``acs_year`` in ``releases``.

        The counts match what one refresh per release, oldest first, would have reported.
        """
        counts = self.merged.groupBy("indicator", "acs_year").agg(
            count_if(col("stored_copies") > 0).alias("kept"),
            count_if(col("stored_copies") == 0).alias("appended"),
            count_if("is_added").alias("added_rows"),
        )
        all_keys = cross_join_indicators(
            releases.select("acs_year").distinct(), self.indicators
        )
        window = Window.partitionBy("indicator")
        row_count = F.sum("kept").over(window) + F.sum("appended").over(
            window.orderBy("acs_year")
        )
        return (
            all_keys.join(counts, ["acs_year", "indicator"], "full")
            .fillna(0, ["kept", "appended", "added_rows"])
            .select(
                "acs_year", "indicator", row_count.alias("published_rows"), "added_rows"
            )
            .filter(col("acs_year").isNotNull())
        )


@dataclass(frozen=True)
class Refresher:
    """Derives indicators from ``source`` and publishes them to ``target``.

    ``area`` filters the observations and the inherited history to one county and its places; such
    a run needs a separate ``target``. ``anchored_names`` switches to the safer display names of
    ``functions.geography.anchored_name``. ``observations`` overrides the observations in
    ``source``, for example with corrected or newly delivered data.

    ``widen`` lets ``area`` add places to those that ``target`` covers. Published history is kept,
    and an added place starts with the releases of this run; ``catch_up`` loads its earlier ones.
    After a live run the tables are scoped to the wider area.
    """

    source: Tables
    target: PublishedTables
    indicators: Sequence[Indicator] = INDICATORS
    area: Area | None = None
    anchored_names: bool = False
    observations: DataFrame | None = None
    widen: bool = False

    def refresh(self, release: int, *, preview: bool = True) -> RefreshResult:
        """Run the yearly refresh, merging one release into each indicator's history."""
        return self._merge(self.derive([release]), preview)

    def catch_up(self, *, preview: bool = True) -> RefreshResult:
        """Merge every stored release into history.

        A release only adds rows for its own period, so a single pass gives the same rows, in the
        same order, as one refresh per release, oldest first, while rewriting history only once.
        """
        return self._merge(self.derive(), preview)

    def catch_up_by_release(self) -> DataFrame:
        """Merge and publish the stored releases one at a time, oldest first, with no preview mode.

        Slower than ``catch_up``, but an interrupted run keeps the releases it has completed.
        Returns the same counts as ``RefreshResult.growth``, recorded after each release.
        """
        spark, growth_rows = self.source.spark, []
        self.target.require_area(self.area, widen=self.widen)
        with scratch_folder(spark, "derived") as staging_dir:
            derived = self.derive()
            derived.write.partitionBy("acs_year").parquet(staging_dir)
            derived = spark.read.schema(derived.schema).parquet(staging_dir)
            for release in get_distinct_releases(self._observations()):
                # The first merge deduplicates history, so later ones only affect their own period.
                in_period = col("period").eqNullSafe(period_label(lit(release)))
                merge_filter = in_period if growth_rows else lit(True)
                growth_rows += [
                    (release, row.indicator, row.merged_rows, row.added_rows)
                    for row in self._publish_step(
                        filter_observations(derived, releases=[release]), merge_filter
                    )
                ]
        return spark.createDataFrame(growth_rows, _GROWTH_SCHEMA)

    def backfill(
        self,
        releases: Sequence[int],
        *,
        preview: bool = True,
        keep_equal_rows: bool = False
    ) -> RefreshResult:
        """Recompute ``releases`` and overwrite history without reading it, removing stale values.

        With ``keep_equal_rows``, identical rows derived from distinct observations are all kept.
        """
        if keep_equal_rows:
            return self._finish(
                to_merged_layout(self.derive(releases, drop_repeats=True)), preview
            )
        return self._finish(
            merge_history(self.derive(releases), None, self.indicators), preview
        )

    def derive(
        self, releases: Sequence[int] | None = None, *, drop_repeats: bool = False
    ) -> DataFrame:
        """Derive unmerged indicator rows for ``releases``, or for all stored releases."""
        observations = filter_observations(self._observations(), releases=releases)
        return derive_indicators(
            observations.distinct() if drop_repeats else observations,
            self.source.catalog,
            self.source.state_names,
            self.indicators,
            anchored_names=self.anchored_names,
        )

    def history(self) -> DataFrame:
        """Read each indicator's published table, falling back to its history in ``source``."""
        published = [
            indicator for indicator in self.indicators if self.target.has(indicator)
        ]
        unpublished = [
            indicator for indicator in self.indicators if indicator not in published
        ]
        history_dfs = [self.target.history(published)] if published else []
        if unpublished:
            spark = self.source.spark
            path = self.source.path("indicator_history")
            if any(indicator.is_map for indicator in unpublished) and files.exists(
                spark, path
            ):
                validate_geoid_type(spark, path)
            source_history = self.source.history.filter(
                belongs_to_indicators(unpublished)
            )
            history_dfs.append(
                self._within_area(source_history) if self.area else source_history
            )
        return reduce(DataFrame.unionByName, history_dfs)

    def _observations(self) -> DataFrame:
        observations = (
            self.source.observations if self.observations is None else self.observations
        )
        return filter_observations(observations, area=self.area)

    def _within_area(self, history: DataFrame) -> DataFrame:
        """Filter history to the names (GEOIDs for maps) that the area has had in any release."""
        columns = ["geo_level", "state_fips", "geoid", "geo_name"]
        geographies = filter_observations(
            self.source.observations, area=self.area
        ).select(columns)
        if self.observations is not None:
            geographies = geographies.union(self._observations().select(columns))
        indicator_exprs = (
            when(is_one_of("geo_level", spec.levels), spec.name)
            for spec in self.indicators
        )
        exploded = geographies.distinct().withColumn(
            "indicator", explode(array_compact(array(*indicator_exprs)))
        )
        with_names = with_geography(
            exploded, self.source.state_names, self.indicators, self.anchored_names
        )
        display_key = shown_as(self.indicators).alias("shown_as")
        area_keys = broadcast_if_few(with_names.select("indicator", display_key))
        return (
            history.select("*", display_key)
            .join(area_keys, area_keys.columns, "left_semi")
            .drop("shown_as")
        )

    def _merge(self, new_rows: DataFrame, preview: bool) -> RefreshResult:
        """Merge ``new_rows`` into history, per table if all tables are already published."""
        merged = merge_history(new_rows, self.history(), self.indicators)
        if (
            preview
            or len(self.indicators) == 1
            or not all(map(self.target.has, self.indicators))
        ):
            return self._finish(merged, preview)
        self.target.require_area(self.area, widen=self.widen)
        with filed_by_indicator(new_rows) as staged:

            def merge_indicator(indicator: Indicator) -> DataFrame:
                inputs = staged.filter(
                    belongs_to_indicators([indicator])
                ), self.target.history([indicator])
                return merge_history(
                    *inputs,
                    [indicator],
                    tasks=estimate_num_tasks(*inputs),
                    is_published=True
                )

            self.target.publish_each(
                merge_indicator, self.indicators, self.area, widen=self.widen
            )
        return RefreshResult(merged, self.indicators)

    def _publish_step(self, new_rows: DataFrame, merge_filter: Column) -> list[Row]:
        """Merge into history matching ``merge_filter``, publish all rows and return the changes."""
        history = self.history()
        to_merge = history.filter(merge_filter)
        unchanged = history.filter(~merge_filter).withColumns(
            {"stored_copies": lit(1), "is_added": lit(False)}
        )
        merged = merge_history(
            new_rows,
            to_merge,
            self.indicators,
            tasks=estimate_num_tasks(new_rows, to_merge),
        )
        with scratch_checkpoint(merged) as checkpointed:
            all_rows = checkpointed.unionByName(unchanged, allowMissingColumns=True)
            return (
                self._finish(
                    all_rows, preview=False, tasks=estimate_num_tasks(all_rows)
                )
                .changes()
                .collect()
            )

    def _finish(
        self, merged: DataFrame, preview: bool, tasks: int | None = None
    ) -> RefreshResult:
        if preview:
            self.target.require_area(self.area, widen=self.widen)
        else:
            self.target.publish(
                merged, self.indicators, self.area, widen=self.widen, tasks=tasks
            )
        return RefreshResult(merged, self.indicators)
