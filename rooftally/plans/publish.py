"""Publish each indicator as a versioned Parquet table, with display headers as column names."""

import json
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from rooftally import files
from rooftally.indicators.definitions import INDICATORS
from rooftally.indicators.spec import Indicator
from rooftally.plans.derive import count_by_indicator
from rooftally.plans.staging import (
    filed_by_indicator,
    to_sorted_display_table,
    side_by_side,
    materialize_sorted,
    written_side_by_side,
)
from rooftally.schemas import INDICATOR_HISTORY, INDICATOR_VALUES
from rooftally.sources.extracts import Area
from rooftally.sources.tables import validate_geoid_type
from rooftally.sources.versioned import VersionedTable, parse_version

# A row ID that increases with file name (part-<task>-<job>-c<counter>.parquet), then row index.
_FILE_POSITION_SQL = """
    shiftleft(bigint(substring_index(substring_index(file_name, '-', 2), '-', -1)), 40)
    + shiftleft(bigint(substring_index(substring_index(file_name, '-c', -1), '.', 1)), 30)
    + row_index
"""


@dataclass(frozen=True)
class PublishedTables:
    """The indicator tables in one folder. Reading files in name order gives dashboard order."""

    spark: SparkSession
    folder: str

    def table(self, indicator: Indicator) -> VersionedTable:
        """Return the indicator's versioned table."""
        return VersionedTable(
            self.spark, f"{self.folder}/{indicator.name}", indicator.schema
        )

    def has(self, indicator: Indicator) -> bool:
        """Return whether the indicator has ever been published to this folder."""
        return bool(self.table(indicator).folders())

    def version(self, indicator: Indicator) -> int:
        """Return the current version number of a published table."""
        return parse_version(self.table(indicator).folders()[0])

    def area(self) -> Area | None:
        """Return the area the tables cover, or None if they are unrestricted or do not exist."""
        paths = self._area_records()
        return (
            Area(**json.loads(files.read_text(self.spark, paths[-1])))
            if paths
            else None
        )

    def require_area(self, area: Area | None, *, widen: bool = False) -> None:
        """Raise if existing tables cover an area other than ``area`` (None means unrestricted).

        With ``widen``, ``area`` may also be a superset of the current area.
        """
        current_area = self.area()
        if current_area == area or current_area is None and self._is_unused():
            return
        is_superset = (
            current_area is not None
            and area is not None
            and area.includes(current_area)
        )
        if not (widen and is_superset):
            raise ValueError(
                f"{self.folder} has the tables for {current_area or 'everywhere'}, not those for "
                f"{area or 'everywhere'}{'; widen them to add places' if is_superset else ''}"
            )

    def rows(self, indicators: Sequence[Indicator] = INDICATORS) -> DataFrame:
        """Read the published rows in the common layout."""

        def read_table(indicator: Indicator) -> DataFrame:
            return (
                self.table(indicator)
                .read()
                .selectExpr(*_common_layout_exprs(indicator))
            )

        # Open tables concurrently, since listing their commits and files is I/O-bound.
        with ThreadPoolExecutor(len(indicators)) as pool:
            return reduce(DataFrame.union, pool.map(read_table, indicators))

    def row_counts(self, indicators: Sequence[Indicator] = INDICATORS) -> DataFrame:
        """Return each published table's row count in a ``rows`` column."""
        return count_by_indicator(self.rows(indicators), indicators, rows=count("*"))

    def history(
        self,
        indicators: Sequence[Indicator] = INDICATORS,
        versions: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Read the published rows as the history for the next refresh.

        ``row_id`` is the row's position in the files. ``batch`` is its negation, so each row counts
        as older than the previous one and sorting preserves the published order.
        ``versions`` maps indicator names to earlier versions to read instead of the current ones.
        """
        dfs = []
        for indicator in indicators:
            table = self.table(indicator)
            if indicator.is_map:
                validate_geoid_type(self.spark, table.folders()[0])
            version = versions[indicator.name] if versions else self.version(indicator)
            columns = [
                *_common_layout_exprs(indicator),
                "_metadata.file_name",
                "_metadata.row_index",
            ]
            dfs.append(table.read_version(version).selectExpr(*columns))
        indexed = reduce(DataFrame.union, dfs).withColumn(
            "row_id", expr(_FILE_POSITION_SQL)
        )
        return indexed.withColumn("batch", -col("row_id")).drop(
            "file_name", "row_index"
        )

    def publish(
        self,
        rows: DataFrame,
        indicators: Sequence[Indicator] = INDICATORS,
        area: Area | None = None,
        *,
        widen: bool = False,
        tasks: int | None = None,
    ) -> None:
        """Overwrite the indicators' tables with ``rows`` for ``area`` (None means unrestricted).

        All tables share one sort, then are staged concurrently and committed sequentially. After a
        failure, committed tables are updated and the rest are unchanged; rerunning completes the
        publish. If the size of ``rows`` is known, pass ``tasks`` to set the sort's parallelism.
        """
        self.require_area(area, widen=widen)

        def stage(indicator: Indicator, table: DataFrame) -> int:
            return self.table(indicator).stage(table)

        with (
            materialize_sorted(rows, indicators, tasks) as ordered,
            written_side_by_side(ordered, indicators, stage) as staged,
        ):
            self._commit(staged, indicators, area)

    def publish_each(
        self,
        get_rows: Callable[[Indicator], DataFrame],
        indicators: Sequence[Indicator] = INDICATORS,
        area: Area | None = None,
        *,
        widen: bool = False,
    ) -> None:
        """Like ``publish``, for sources that can be read per indicator, such as published tables.

        Filters ``get_rows(indicator)`` to that indicator, sorts using only its columns and keys,
        and writes the result directly to its table.
        """
        self.require_area(area, widen=widen)

        def stage(indicator: Indicator) -> int:
            return self.table(indicator).stage(
                to_sorted_display_table(get_rows(indicator), indicator)
            )

        with side_by_side(self.spark, indicators, stage) as staged:
            self._commit(staged, indicators, area)

    def replace_where(
        self,
        condition: Column,
        rows: DataFrame,
        indicators: Sequence[Indicator] = INDICATORS,
    ) -> None:
        """Republish the tables, replacing the rows that match ``condition`` with ``rows``."""
        with filed_by_indicator(rows.select(*INDICATOR_HISTORY.names)) as replacements:

            def get_rows(indicator: Indicator) -> DataFrame:
                unchanged = self.history([indicator]).filter(
                    ~condition.eqNullSafe(True)
                )
                return unchanged.unionByName(replacements)

            self.publish_each(get_rows, indicators)

    def _commit(
        self,
        staged: Sequence[Future[int]],
        indicators: Sequence[Indicator],
        area: Area | None,
    ) -> None:
        # Record the area only once the first table is staged successfully, but before any commit,
        # so that a run for a narrower area cannot overwrite rows already visible to readers.
        staged[0].result()
        if area and area != self.area():
            area_path = f"{self.folder}/_area/{len(self._area_records()):010d}.json"
            files.write_text(self.spark, area_path, json.dumps(asdict(area)))
        for indicator, version_future in zip(indicators, staged):
            self.table(indicator).commit(version_future.result())

    def _area_records(self) -> list[str]:
        """List the metadata file path for each area the tables have covered, oldest first."""
        names = files.list_names(self.spark, f"{self.folder}/_area")
        return [
            f"{self.folder}/_area/{name}" for name in names if name.endswith(".json")
        ]

    def _is_unused(self) -> bool:
        tables = files.list_names(self.spark, self.folder)
        return not any(
            files.exists(self.spark, f"{self.folder}/{t}/_commits") for t in tables
        )


def _common_layout_exprs(indicator: Indicator) -> list[str]:
    """Build SQL expressions that convert ``to_display_table`` output back to the common layout."""
    sources = {name: f"`{header}`" for name, header in indicator.headers.items()}
    return [f"'{indicator.name}' AS indicator"] + [
        f"CAST({sources.get(field.name, 'NULL')} AS {field.dataType.typeName()}) AS {field.name}"
        for field in INDICATOR_VALUES
    ]
