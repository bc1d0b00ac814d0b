"""Import historical dashboard data from spreadsheets into typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    nullif,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from rooftally import schemas
from rooftally.functions.literals import string_array_literal
from rooftally.functions.text import any_of, regex_full_match, parse_decimal
from rooftally.indicators.definitions import INDICATORS
from rooftally.indicators.spec import Indicator, belongs_to_indicators
from rooftally.operators.columns import compute_once
from rooftally.operators.joins import join_skewed
from rooftally.schemas import INDICATOR_VALUES, INT, LONG, MEASURES, TEXT, TEXTS
from rooftally.sources.versioned import VersionedTable, rebalance_by_partition

STATUS_OK = "ok"

_SHEET_ROW_SCHEMA = schemas.schema(
    tab_id=LONG, row_no=INT, dashboard_id=LONG, status=TEXT, indicator=TEXT
)
IMPORTED_SCHEMA = schemas.schema(_SHEET_ROW_SCHEMA, INDICATOR_VALUES)
REJECTED_SCHEMA = schemas.schema(_SHEET_ROW_SCHEMA, cells=TEXTS)


def parse_sheet_rows(
    sheet_rows: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Parse each non-blank data row into a ``status``, raw ``cells`` and, if ``ok``, typed values.

    Columns are resolved by the display headers in row 1 of each tab, so their order does not matter.
    """
    positions = struct(
        *(_header_position(name, indicators) for name in INDICATOR_VALUES.names)
    )
    headers = sheet_rows.filter(col("row_no") == 1).select(
        "tab_id", positions.alias("places")
    )
    data_rows = sheet_rows.filter(
        (col("row_no") != 1) & (trim(array_join("cells", "")) != "")
    )
    raw_values = compute_once(
        join_skewed(data_rows, headers, ["tab_id"], "left", spread_by="row_no"),
        **{name: _cell(name) for name in INDICATOR_VALUES.names},
    )
    numbers = {name: parse_decimal(translate(name, "$,%", "")) for name in MEASURES}
    is_map = belongs_to_indicators(
        indicator for indicator in indicators if indicator.is_map
    )
    # A spreadsheet that coerces a GEOID to a number drops its leading zero or shows 1.7113E+10.
    has_tract_geoid = regex_full_match(coalesce("geoid", lit("")), "[0-9]{11,}")
    status = (
        when(
            col("places.geography").isNull() | col("places.period").isNull(), "bad_tab"
        )
        .when(is_map & ~has_tract_geoid, "bad_geoid")
        .when(
            any_of(
                col(name).isNotNull() & number.isNull()
                for name, number in numbers.items()
            ),
            "bad_number",
        )
        .otherwise(STATUS_OK)
    )
    typed_values = [
        when(col("status") == STATUS_OK, numbers.get(name, col(name))).alias(name)
        for name in INDICATOR_VALUES.names
    ]
    return compute_once(raw_values, status=status).select(
        *_SHEET_ROW_SCHEMA.names, *typed_values, "cells"
    )


def import_sheets(sheet_rows: DataFrame, folder: str) -> DataFrame:
    """Write valid rows by indicator, quarantine the rest, and return the union of both tables."""
    imported = get_sheet_history_table(sheet_rows.sparkSession, folder)
    rejected = rejected_sheet_rows(sheet_rows.sparkSession, folder)
    parsed = parse_sheet_rows(sheet_rows).persist()
    try:
        imported.replace(
            rebalance_by_partition(
                parsed.filter(col("status") == STATUS_OK), imported.partition_by
            )
        )
        rejected.replace(parsed.filter(col("status") != STATUS_OK))
    finally:
        parsed.unpersist()
    return imported.read().unionByName(
        rejected.read().drop("cells"), allowMissingColumns=True
    )


def get_sheet_history_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of typed spreadsheet history, partitioned by indicator."""
    return VersionedTable(
        spark, f"{folder}/sheet_history", IMPORTED_SCHEMA, ["indicator"]
    )


def rejected_sheet_rows(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the quarantine table of invalid spreadsheet rows and their raw cells."""
    return VersionedTable(spark, f"{folder}/rejected_sheet_rows", REJECTED_SCHEMA)


def _header_position(column: str, indicators: Sequence[Indicator]) -> Column:
    """Return the 1-based position of the indicator's header for ``column``, or null if absent."""
    matching_indicators = [
        indicator for indicator in indicators if column in indicator.headers
    ]
    names = string_array_literal(indicator.name for indicator in matching_indicators)
    headers = string_array_literal(
        indicator.headers[column] for indicator in matching_indicators
    )
    header = try_element_at(map_from_arrays(names, headers), col("indicator"))
    position = array_position(transform("cells", lambda cell: trim(cell)), header)
    return nullif(position, lit(0)).alias(column)


def _cell(column: str) -> Column:
    return nullif(trim(get("cells", col("places")[column] - 1)), lit(""))
