"""Merge the dashboards' spreadsheet history with the central history to retire the sheets."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    to_json,
    translate,
    trim,
    when,
)

from rooftally import schemas
from rooftally.functions.measures import round_measure
from rooftally.functions.periods import parse_release, period_label, release_of
from rooftally.indicators.definitions import INDICATORS, MAP_INDICATORS
from rooftally.indicators.spec import Indicator, MergeStrategy, belongs_to_indicators
from rooftally.ingest.sheets import STATUS_OK, parse_sheet_rows
from rooftally.operators.columns import compute_once
from rooftally.operators.dedup import max_row_per_key
from rooftally.plans.derive import count_by_indicator
from rooftally.plans.merge import latest_record_aggs
from rooftally.plans.publish import PublishedTables
from rooftally.plans.staging import to_sorted_display_table
from rooftally.schemas import (
    COMMON_LAYOUT,
    FIGURE_KEY,
    INDICATOR_VALUES,
    LONG,
    MEASURES,
    TEXT,
)
from rooftally.sources.tables import Tables
from rooftally.sources.versioned import VersionedTable
from rooftally.workspace import checkpoint

HISTORY = "indicator_history"
SHEETS = "sheet_rows"
PUBLISHED = "published"
# For sheet rows, ``row_id`` is the row number in the tab. ``content`` is the original row as JSON.
QUARANTINE_SCHEMA = schemas.schema(
    source=TEXT, tab_id=LONG, row_id=LONG, indicator=TEXT, reason=TEXT, content=TEXT
)
# Central history batch ids are 32-bit, so sheet rows sort as older than all of them.
_NEWEST_SHEET_BATCH = -(2**32)


@dataclass(frozen=True)
class ConsolidationResult:
    """The rows that a consolidation published and quarantined, or would have in preview mode.

    ``checked`` holds every input row, either cleaned or with a rejection ``reason``; ``united``
    holds the merged output rows.
    """

    checked: DataFrame
    united: DataFrame

    def rows(self) -> DataFrame:
        """Return the merged rows with ``from_history`` and ``from_sheets`` occurrence counts."""
        return self.united.drop("batch", "row_id")

    def table(self, indicator: Indicator) -> DataFrame:
        """Return one indicator's table with its display headers, in dashboard order."""
        return to_sorted_display_table(self.united, indicator)

    def quarantined(self) -> DataFrame:
        """Return the rejected rows with their source, content and rejection reason."""
        return self.checked.filter(col("reason").isNotNull()).to(QUARANTINE_SCHEMA)

    def changes(self) -> DataFrame:
        """Count rows by source and outcome for each indicator, including empty ones, in one pass.

        Inputs are ``stored_rows`` (central history), ``imported_rows`` (sheets) and
        ``published_rows`` (target). Outcomes are ``quarantined_rows``, ``merged_rows`` and
        ``dropped_rows`` (duplicates, or superseded by a larger value). ``repaired_rows`` are valid
        rows whose text was normalized, and ``sheet_only_rows`` are merged rows that appear in the
        sheets but not in the central history.
        """
        value = col("measure_1")
        is_usable = col("is_usable")

        def has_retained_value(source: str) -> Column:
            source_max = F.max(when(col("source") == source, value))
            return (_count_from_source(source) > 0) & source_max.eqNullSafe(
                F.max(value)
            )

        source_by_metric = {
            "stored_rows": HISTORY,
            "imported_rows": SHEETS,
            "published_rows": PUBLISHED,
        }
        # Each group of valid rows becomes one output row.
        groups = self.checked.groupBy(
            *FIGURE_KEY,
            when(~_uses_keep_largest(), value).alias("kept_apart"),
            "measure_2",
            col("reason").isNull().alias("is_usable"),
        ).agg(
            *(
                _count_from_source(source).alias(name)
                for name, source in source_by_metric.items()
            ),
            count("*").alias("rows"),
            count_if("is_repaired").alias("repaired"),
            (has_retained_value(SHEETS) & ~has_retained_value(HISTORY)).alias(
                "is_sheet_only"
            ),
        )
        return count_by_indicator(
            groups,
            INDICATORS,
            **{name: F.sum(name) for name in source_by_metric},
            quarantined_rows=F.sum(when(~is_usable, col("rows"))),
            repaired_rows=F.sum(when(is_usable, col("repaired"))),
            merged_rows=count_if(is_usable),
            sheet_only_rows=count_if(is_usable & col("is_sheet_only")),
            dropped_rows=F.sum(when(is_usable, col("rows") - 1)),
        )


def consolidate(
    source: Tables, target: PublishedTables, *, preview: bool = True
) -> ConsolidationResult:
    """Merge both histories into one cleaned set of tables and quarantine invalid rows.

    Writes nothing unless it is called with ``preview=False``. Existing rows in ``target`` are
    merged in, so rerunning this after a refresh loses no data.
    """
    target.require_area(None)
    dfs = [_repair_rows(_union_histories(source))]
    if published := [indicator for indicator in INDICATORS if target.has(indicator)]:
        # Treat published rows as newer than any source row to preserve their order.
        metadata_columns = {
            "source": lit(PUBLISHED),
            "batch": col("batch") + lit(2**58),
        }
        dfs.append(target.history(published).withColumns(metadata_columns))
    checked = _union_by_name(dfs)
    if preview:
        return ConsolidationResult(
            checked, _apply_keep_largest(_deduplicate_valid_rows(checked))
        )

    checked = checkpoint(checked)
    result = ConsolidationResult(
        checked, _apply_keep_largest(checkpoint(_deduplicate_valid_rows(checked)))
    )
    quarantine_table(target).replace(result.quarantined())
    target.publish(result.united)
    return result


def quarantine_table(target: PublishedTables) -> VersionedTable:
    """Return the table of rows rejected by ``consolidate``, with their source and reason."""
    return VersionedTable(
        target.spark, f"{target.folder}/quarantined_history", QUARANTINE_SCHEMA
    )


def _deduplicate_valid_rows(checked: DataFrame) -> DataFrame:
    """Deduplicate valid rows, keeping a count per history and the latest record's sort position."""
    source_counts = _count_from_source(HISTORY).alias(
        "from_history"
    ), _count_from_source(SHEETS).alias("from_sheets")
    valid_df = checked.filter(col("reason").isNull())
    return valid_df.groupBy(*COMMON_LAYOUT).agg(*source_counts, *latest_record_aggs())


def _apply_keep_largest(deduplicated: DataFrame) -> DataFrame:
    """Keep only the row with the largest value per figure for ``KEEP_LARGEST`` indicators."""
    largest = max_row_per_key(
        deduplicated.filter(_uses_keep_largest()), FIGURE_KEY, ["measure_1"]
    )
    return deduplicated.filter(~_uses_keep_largest()).union(largest)


def _uses_keep_largest() -> Column:
    return belongs_to_indicators(
        spec for spec in INDICATORS if spec.merge is MergeStrategy.KEEP_LARGEST
    )


def _count_from_source(source: str) -> Column:
    return count_if(col("source") == source)


def _union_histories(source: Tables) -> DataFrame:
    def null_if_unused(name: str) -> Column:
        is_unused = belongs_to_indicators(
            spec for spec in INDICATORS if name not in spec.headers
        )
        return when(~is_unused, col(name))

    value_columns = {name: null_if_unused(name) for name in INDICATOR_VALUES.names}
    central = source.history.withColumns(value_columns).withColumns(
        {
            "source": lit(HISTORY),
            "raw": struct(*INDICATOR_VALUES.names),
            "status": lit(STATUS_OK),
        }
    )
    sheets = parse_sheet_rows(source.read("sheet_rows")).withColumns(
        {
            "source": lit(SHEETS),
            "row_id": col("row_no"),
            "batch": lit(_NEWEST_SHEET_BATCH) - col("row_no"),
        }
    )
    return _union_by_name([central, sheets])


def _repair_rows(df: DataFrame) -> DataFrame:
    """Normalize values and tag invalid rows with a ``reason`` and their original ``content``."""
    text_columns = {name: nullif(trim(name), lit("")) for name in FIGURE_KEY[1:]}
    df = df.withColumn("given_texts", array(*text_columns))
    df = df.withColumns(
        text_columns | {name: round_measure(col(name)) for name in MEASURES}
    )
    df = df.withColumn("period", _normalize_period(col("period")))
    df = df.withColumn("is_repaired", array(*text_columns) != col("given_texts"))
    reason = (
        when(col("status") != STATUS_OK, col("status"))
        .when(~belongs_to_indicators(INDICATORS), "other_indicator")
        .when(col("geography").isNull(), "no_geography")
        .when(belongs_to_indicators(MAP_INDICATORS) & col("geoid").isNull(), "no_geoid")
        .when(release_of(col("period")).isNull(), "bad_period")
    )
    content = when(
        col("reason").isNotNull(), coalesce(to_json("cells"), to_json("raw"))
    )
    metadata_columns = ["source", "tab_id", "row_id", "batch", "is_repaired", "reason"]
    checked = compute_once(df, reason=reason)
    return checked.select(*COMMON_LAYOUT, *metadata_columns, content.alias("content"))


def _normalize_period(period: Column) -> Column:
    """Normalize a period label: ``2009–2013`` and ``2013`` both become ``2009-2013``."""
    return coalesce(period_label(parse_release(period)), translate(period, "–", "-"))


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
