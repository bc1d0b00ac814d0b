"""Merge new indicator rows into history idempotently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from rooftally.indicators.definitions import INDICATORS
from rooftally.indicators.spec import (
    Indicator,
    MergeStrategy,
    belongs_to_indicators,
    indicator_flag,
)
from rooftally.schemas import COMMON_LAYOUT, FIGURE_KEY, INDICATOR_VALUES

# Stored batch numbers are 32-bit. New rows get numbers above that range, increasing by release.
_FIRST_NEW_BATCH = 2**32


def stored_rows(
    history: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Filter history to ``indicators`` and null out the columns each indicator does not use."""
    if history.schema["geoid"].dataType != INDICATOR_VALUES["geoid"].dataType:
        raise TypeError("GEOID must be text: a numeric one has lost its leading zeros")
    masked_columns = {
        name: when(
            belongs_to_indicators(spec for spec in indicators if name in spec.headers),
            col(name),
        )
        for name in INDICATOR_VALUES.names
        if not all(name in spec.headers for spec in indicators)
    }
    return history.filter(belongs_to_indicators(indicators)).withColumns(masked_columns)


def union_with_history(
    new_rows: DataFrame,
    history: DataFrame | None,
    indicators: Sequence[Indicator] = INDICATORS,
) -> DataFrame:
    """Union new and stored rows by column name, flagging the stored rows with ``is_stored``."""
    incoming = new_rows.withColumns(
        {"batch": col("acs_year") + lit(_FIRST_NEW_BATCH), "is_stored": lit(False)}
    )
    if history is None:
        return incoming
    stored = stored_rows(history, indicators).withColumn("is_stored", lit(True))
    return incoming.unionByName(stored, allowMissingColumns=True)


def merge_history(
    new_rows: DataFrame,
    history: DataFrame | None,
    indicators: Sequence[Indicator] = INDICATORS,
    *,
    scope: Sequence[str] = (),
    tasks: int | None = None,
    is_published: bool = False,
) -> DataFrame:
    """Merge derived rows into ``history`` using each indicator's strategy, in a single shuffle.

    Rows are deduplicated using null-safe equality. Conflicting values for a key are all kept,
    except that ``MergeStrategy.KEEP_LARGEST`` keeps only the largest ``measure_1``, new or stored.

    The output has the common layout plus ``batch`` and ``row_id`` (from the latest record, for
    sorting), ``stored_copies`` (the number of stored rows merged into the row), ``is_added``
    (true if it equals none of them) and ``acs_year`` (the release it was derived from, if any).

    If ``tasks`` is set, repartitions by geography and period for better compression.
    Set ``is_published`` only for a ``PublishedTables.history`` result; it enables a faster merge.
    """
    rows = union_with_history(new_rows, history, indicators)
    if tasks:
        rows = rows.repartition(tasks, *scope, "geoid", "geography", "period")
    keeps_both = indicator_flag(
        indicators, lambda spec: spec.merge is MergeStrategy.KEEP_BOTH
    )
    value = col("measure_1")
    is_stored = col("is_stored")
    stored_count = count_if(is_stored)
    is_added = (stored_count == 0) | ~F.max(value).eqNullSafe(
        F.max(when(is_stored, value))
    )
    metadata_columns = ["batch", "row_id", "stored_copies", "is_added", "acs_year"]
    return (
        rows.groupBy(
            *scope,
            *FIGURE_KEY,
            when(keeps_both, value).alias("kept_apart"),
            "measure_2",
        )
        .agg(
            F.max(value).alias("measure_1"),
            *(
                _latest_published_record_aggs()
                if is_published
                else latest_record_aggs()
            ),
            stored_count.alias("stored_copies"),
            is_added.alias("is_added"),
            F.max("acs_year").alias("acs_year"),
        )
        .select(*scope, *COMMON_LAYOUT, *metadata_columns)
    )


def to_merged_layout(new_rows: DataFrame) -> DataFrame:
    """Convert derived rows to the ``merge_history`` output schema without deduplicating them."""
    metadata_columns = {"stored_copies": lit(0).cast("bigint"), "is_added": lit(True)}
    return (
        union_with_history(new_rows, None)
        .drop("is_stored")
        .withColumns(metadata_columns)
    )


def latest_record_aggs() -> list[Column]:
    """Return aggregates for a group's highest ``batch`` and the lowest ``row_id`` in that batch.

    Both are packed into one decimal for comparison, because a struct prevents hash aggregation.
    """
    multiplier = f"{10**20}BD"
    return [
        expr("max(batch) AS batch"),
        expr(
            f"bigint(min(row_id - batch * {multiplier}) + max(batch) * {multiplier}) AS row_id"
        ),
    ]


def _latest_published_record_aggs() -> list[Column]:
    """Return ``latest_record_aggs`` equivalents for published history, without decimal arithmetic.

    Relies on a key's new rows sharing one batch, and on its first published row being the latest.
    """
    return [
        expr("max(batch) AS batch"),
        expr(
            "if(max(batch) > 0, min(if(is_stored, NULL, row_id)), -max(batch)) AS row_id"
        ),
    ]
