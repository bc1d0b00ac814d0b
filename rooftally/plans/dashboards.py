"""Refresh all local dashboards in one run, each with its own area and history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, shiftright, when

from rooftally import schemas
from rooftally.codes import PLACE
from rooftally.ingest.sheets import STATUS_OK, parse_sheet_rows, rejected_sheet_rows
from rooftally.operators.joins import join_on_prefix, join_skewed
from rooftally.plans.derive import select_observations, summarize
from rooftally.plans.merge import merge_history
from rooftally.plans.ordering import in_dashboard_order
from rooftally.schemas import LONG
from rooftally.sources.extracts import filter_observations, is_fetched_table
from rooftally.sources.tables import Tables
from rooftally.sources.versioned import VersionedTable
from rooftally.workspace import checkpoint

DASHBOARD_ROWS_SCHEMA = schemas.schema(
    schemas.schema(dashboard_id=LONG, indicator=schemas.TEXT), schemas.INDICATOR_VALUES
)
_SCOPE = ("dashboard_id",)
# Subtracted from stored batch ids on every run, so they sort as older than any new batch.
_BATCH_AGE_OFFSET = 2**33
_AREA_KEY = ("state_fips", "is_place", "area")


def assign_to_dashboards(observations: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Return each observation once per dashboard that covers it, with the ``dashboard_id``.

    County and tract rows match on county. Places match on name prefix, which is resolved once per
    distinct name, so the observations need only a single equi-join.
    """
    is_place = col("geo_level") == PLACE
    place_names = (
        observations.filter(is_place).select("state_fips", "geo_name").distinct()
    )
    prefixes = dashboards.withColumn("prefix", explode("place_prefixes"))
    places = join_on_prefix(place_names, prefixes, ["state_fips"], "geo_name", "prefix")
    dashboard_areas = _select_area_members(places, "geo_name", is_place=True).distinct()
    dashboard_areas = dashboard_areas.union(
        _select_area_members(dashboards, "county_fips", is_place=False)
    )
    area = when(is_place, col("geo_name")).otherwise(col("county_fips"))
    keyed = observations.withColumns({"is_place": is_place, "area": area})
    matched = join_skewed(keyed, dashboard_areas, _AREA_KEY, spread_by="geoid")
    return matched.select("dashboard_id", *observations.columns)


def extract_for_dashboards(
    observations: DataFrame, dashboards: DataFrame, releases: Sequence[int]
) -> DataFrame:
    """Return the distinct observations that each dashboard fetches for ``releases``."""
    fetched = filter_observations(observations, releases=releases).filter(
        is_fetched_table()
    )
    return assign_to_dashboards(fetched, dashboards).distinct()


@dataclass(frozen=True)
class DashboardTables:
    """A single table of all dashboards' indicator rows that supports per-dashboard reads.

    Partitioning by dashboard would create millions of small files. Instead, each partition holds
    a sorted block of 256 consecutive ids, and Parquet statistics allow data skipping within it.
    """

    spark: SparkSession
    folder: str

    BLOCK_BITS = 8

    def publish(self, merged: DataFrame) -> None:
        """Overwrite the table with ``merged``, with each dashboard's rows in display order."""
        with_block_id = merged.withColumn(
            "block", shiftright("dashboard_id", self.BLOCK_BITS)
        )
        self._table().replace(
            in_dashboard_order(with_block_id, scope=["block", *_SCOPE])
        )

    def exists(self) -> bool:
        """Return whether anything has been published to this table."""
        return bool(self._table().folders())

    def rows(self) -> DataFrame:
        """Return the rows of all dashboards."""
        return self._table().read().to(DASHBOARD_ROWS_SCHEMA)

    def dashboard(self, dashboard_id: int) -> DataFrame:
        """Return the rows of one dashboard."""
        partition = (
            self._table().read().filter(col("block") == dashboard_id >> self.BLOCK_BITS)
        )
        return partition.filter(col("dashboard_id") == dashboard_id).to(
            DASHBOARD_ROWS_SCHEMA
        )

    def history(self) -> DataFrame:
        """Return the published rows as history for the next refresh, preserving their order."""
        rows = self._table().read().drop("block")
        return rows.withColumn("batch", col("batch") - _BATCH_AGE_OFFSET)

    def _table(self) -> VersionedTable:
        schema = schemas.schema(
            DASHBOARD_ROWS_SCHEMA, batch=LONG, row_id=LONG, block=LONG
        )
        return VersionedTable(
            self.spark, f"{self.folder}/dashboard_rows", schema, ["block"]
        )


def merge_dashboards(
    source: Tables, release: int, history: DataFrame | None = None
) -> DataFrame:
    """Merge a release into each dashboard's ``history``, which defaults to its spreadsheet rows."""
    observations = filter_observations(source.observations, releases=[release])
    selected = select_observations(observations, source.catalog)
    assigned = assign_to_dashboards(selected, source.dashboards)
    new_rows = summarize(assigned, source.state_names, scope=_SCOPE)
    if history is None:
        history = _sheet_history(
            parse_sheet_rows(source.read("sheet_rows")), source.dashboards
        )
    return merge_history(new_rows, history, scope=_SCOPE)


def refresh_every_dashboard(
    source: Tables, target: DashboardTables, release: int, *, preview: bool = True
) -> DataFrame:
    """Refresh all dashboards and return their rows. Writes nothing unless ``preview=False``.

    The first run on a ``target`` loads history from the spreadsheets and quarantines their invalid
    rows in the same folder. Later runs use the last published rows as history.
    """
    history = target.history() if target.exists() else None
    if preview:
        return merge_dashboards(source, release, history).to(DASHBOARD_ROWS_SCHEMA)
    if history is None:
        parsed = checkpoint(parse_sheet_rows(source.read("sheet_rows")))
        invalid_df = parsed.filter(col("status") != STATUS_OK)
        rejected_sheet_rows(target.spark, target.folder).replace(invalid_df)
        history = _sheet_history(parsed, source.dashboards)
    target.publish(merge_dashboards(source, release, history))
    return target.rows()


def _sheet_history(parsed: DataFrame, dashboards: DataFrame) -> DataFrame:
    # Tabs are already in dashboard order, so treat each row as an older batch than the row above.
    return (
        parsed.filter(col("status") == STATUS_OK)
        .join(dashboards, "dashboard_id", "left_semi")
        .select(
            *DASHBOARD_ROWS_SCHEMA.names, col("row_no").cast("bigint").alias("row_id")
        )
        .withColumn("batch", -col("row_id"))
    )


def _select_area_members(
    df: DataFrame, area_column: str, *, is_place: bool
) -> DataFrame:
    return df.select(
        "dashboard_id",
        "state_fips",
        lit(is_place).alias("is_place"),
        col(area_column).alias("area"),
    )
