"""Export indicator tables as CSV files or spreadsheet tabs for dashboards that read them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, when, xxhash64

from rooftally.functions.literals import string_array_literal
from rooftally.indicators.definitions import INDICATORS
from rooftally.indicators.spec import Indicator, belongs_to_indicators
from rooftally.operators.joins import join_skewed
from rooftally.operators.ranking import checkpoint_sorted_slices, with_row_numbers
from rooftally.plans.merge import latest_record_aggs
from rooftally.plans.ordering import in_dashboard_order
from rooftally.plans.staging import written_side_by_side
from rooftally.schemas import COMMON_LAYOUT, INDICATOR_VALUES, MEASURES, SHEET_ROWS

# Standard CSV: escape quotes by doubling them, not with a backslash, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    history: DataFrame, folder: str, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Write a new CSV folder per indicator, deduplicated and in dashboard order.

    Returns the exported rows with their ``position``, which matches the row order in the folder's
    files when they are read in filename order.
    """
    deduplicated = (
        history.filter(belongs_to_indicators(indicators))
        .groupBy(*COMMON_LAYOUT)
        .agg(*latest_record_aggs())
    )
    ordered = checkpoint_sorted_slices(
        in_dashboard_order(deduplicated, indicators).drop("batch")
    )

    def write_csv(indicator: Indicator, table: DataFrame) -> None:
        table.write.options(**CSV_OPTIONS).csv(f"{folder}/{indicator.name}")

    with written_side_by_side(ordered, indicators, write_csv) as futures:
        for future in futures:
            future.result()
    return with_row_numbers(ordered, ["indicator"]).select(
        "position", "row_id", *COMMON_LAYOUT
    )


def read_export(spark: SparkSession, folder: str, indicator: Indicator) -> DataFrame:
    """Read one indicator's CSV export with its declared schema. Row order is not guaranteed."""
    reader = spark.read.schema(indicator.schema).options(**CSV_OPTIONS, multiLine=True)
    # Override nullValue to preserve quoted empty strings. Unquoted empty fields still read as null.
    return reader.option("nullValue", "\0").csv(f"{folder}/{indicator.name}")


def as_sheet_rows(
    merged: DataFrame,
    sheet_rows: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
) -> DataFrame:
    """Format merged rows as text cells, one tab per dashboard and indicator, with headers in row 1.

    Each table reuses its existing ``tab_id`` from ``sheet_rows``, the lowest if there are several.
    A table with no existing tab gets a deterministic negative ``tab_id``.
    """
    ordered = in_dashboard_order(merged, indicators, scope=["dashboard_id"])
    tab_key = ["dashboard_id", "indicator"]
    formatted = (
        with_row_numbers(
            checkpoint_sorted_slices(ordered.select("dashboard_id", *COMMON_LAYOUT)),
            tab_key,
        )
        .withColumns({name: _format_number(col(name)) for name in MEASURES})
        .fillna("", INDICATOR_VALUES.names)
    )
    headers = [
        when(belongs_to_indicators([spec]), string_array_literal(spec.headers.values()))
        for spec in indicators
    ]
    values = [
        when(belongs_to_indicators([spec]), array(*spec.headers)) for spec in indicators
    ]
    # Explode each tab's first row into a header row and a data row.
    row_numbers = expr("if(position = 1, array(1, 2), array(position + 1))")
    cells = when(col("row_no") == 1, coalesce(*headers)).otherwise(coalesce(*values))
    existing_tabs = sheet_rows.groupBy(*tab_key).agg(F.min("tab_id").alias("tab_id"))
    tab_id = coalesce("tab_id", xxhash64(*tab_key).bitwiseOR(-(2**63)))
    return (
        join_skewed(formatted, existing_tabs, tab_key, "left", spread_by="position")
        .withColumn("row_no", explode(row_numbers))
        .withColumns({"tab_id": tab_id, "cells": cells})
        .to(SHEET_ROWS)
    )


def _format_number(value: Column) -> Column:
    """Cast a number to a string without losing precision, omitting ``.0`` for whole numbers."""
    integer = value.try_cast("bigint")
    return when(integer == value, integer.cast("string")).otherwise(
        value.cast("string")
    )
