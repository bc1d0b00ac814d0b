"""Parse landed CSV extracts into observations.

Spark's CSV reader cannot handle headers that vary between files or report why a line is invalid.
File contents already arrive in a table column, so they are parsed and validated with SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from rooftally import schemas
from rooftally.functions.periods import parse_release
from rooftally.functions.text import all_of, regex_full_match, parse_decimal
from rooftally.ingest.store import PARTITION_COLUMNS
from rooftally.operators.blocks import repartition_for_explode
from rooftally.operators.columns import compute_once
from rooftally.operators.dedup import max_row_per_key
from rooftally.schemas import INT, LONG, OBSERVATION_KEY, TEXT, TIMESTAMP
from rooftally.sources.keyed import KeyedTable
from rooftally.sources.versioned import VersionedTable

# Maps CSV header names to output column names.
HEADER_TO_COLUMN = {
    "GEOID": "geoid",
    "NAME": "geo_name",
    "variable": "variable",
    "estimate": "estimate",
    "moe": "moe",
}
NULL_VALUES = ("", "NA")

ACCEPTED_SCHEMA = schemas.schema(
    schemas.OBSERVATIONS, file_id=LONG, fetched_at=TIMESTAMP, line_no=INT
)
REJECTED_SCHEMA = schemas.schema(file_id=LONG, line_no=INT, reason=TEXT, line=TEXT)
_FETCH_ORDER = ("fetched_at", "file_id", "line_no")

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'


@dataclass(frozen=True)
class ExtractTables:
    """The observation and quarantine tables loaded from CSV extracts."""

    spark: SparkSession
    folder: str

    @property
    def accepted(self) -> KeyedTable:
        """The latest fetch of each observation, partitioned by release, table and level."""
        table = VersionedTable(
            self.spark,
            f"{self.folder}/observations",
            ACCEPTED_SCHEMA,
            PARTITION_COLUMNS,
        )
        return KeyedTable(table, OBSERVATION_KEY, _FETCH_ORDER)

    @property
    def rejected(self) -> KeyedTable:
        """Invalid lines and invalid files (recorded as line 0), with their rejection reasons."""
        table = VersionedTable(
            self.spark, f"{self.folder}/rejected_lines", REJECTED_SCHEMA
        )
        return KeyedTable(table, ["file_id", "line_no"])

    def load(self, extract_files: DataFrame) -> None:
        """Upsert a batch of files. Loading is idempotent and order-independent."""
        lines_df = parse_extracts(extract_files).persist()
        try:
            self.accepted.upsert(get_latest_values(lines_df))
            self.rejected.upsert(rejected_lines(lines_df))
        finally:
            lines_df.unpersist()

    def observations(self) -> DataFrame:
        """Return the loaded observations with their source ``file_id``."""
        return self.accepted.read().drop("fetched_at", "line_no")


def parse_extracts(extract_files: DataFrame) -> DataFrame:
    """Return one typed row per data line, plus one row with ``line_no`` 0 per invalid file.

    Invalid rows carry a ``reason`` and their raw ``line``; both are null for valid rows.
    """
    files_df = _parse_headers(
        repartition_for_explode(extract_files, "file_id").dropDuplicates(["file_id"])
    )
    valid_file_lines = when(col("file_problem").isNull(), split("body", r"\r?\n"))
    is_data_line = (col("index") > col("header_index")) & (col("line") != "")
    lines_df = files_df.select(
        "*", posexplode_outer(valid_file_lines).alias("index", "line")
    )
    lines_df = lines_df.filter(col("index").isNull() | is_data_line)
    lines_df = compute_once(lines_df, fields=_split_fields(col("line")))
    raw_fields = {
        name: get("fields", col("places")[name] - 1)
        for name in HEADER_TO_COLUMN.values()
    }
    lines_df = compute_once(
        lines_df, **{name: _unquote(field) for name, field in raw_fields.items()}
    )
    lines_df = compute_once(
        lines_df, reason=coalesce("file_problem", _line_rejection_reason())
    )
    return lines_df.withColumns(
        {
            "estimate": parse_decimal(col("estimate")),
            "moe": parse_decimal(col("moe")),
            "line_no": coalesce(col("index") + 1, lit(0)),
            "line": when(col("reason").isNotNull(), col("line")),
        }
    ).select(*ACCEPTED_SCHEMA.names, "reason", "line")


def get_latest_values(lines_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each release, geography and variable."""
    valid_df = lines_df.filter(col("reason").isNull()).select(*ACCEPTED_SCHEMA.names)
    return max_row_per_key(valid_df, OBSERVATION_KEY, _FETCH_ORDER)


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines and files, with the details needed to refetch them."""
    return lines_df.filter(col("reason").isNotNull()).select(*REJECTED_SCHEMA.names)


def _parse_headers(files_df: DataFrame) -> DataFrame:
    """Add the release, header line index, column positions (``places``) and any file error."""
    header_pattern = r"\A((?:\r?\n)*+)([^\n]*?)(?:\r?\n|\z)"
    files_df = compute_once(
        files_df,
        acs_year=parse_release(col("year_text")),
        header_index=regexp_count(regexp_extract("body", header_pattern, 1), lit("\n")),
        header=coalesce(regexp_extract("body", header_pattern, 2), lit("")),
    )
    files_df = compute_once(
        files_df, names=transform(_split_fields(col("header")), _unquote)
    )
    positions = [
        array_position("names", name).alias(column)
        for name, column in HEADER_TO_COLUMN.items()
    ]
    has_required_headers = all_of(
        array_contains("names", name) for name in HEADER_TO_COLUMN
    )
    rejection_reason = (
        when(col("acs_year").isNull(), "bad_year")
        .when(col("header") == "", "empty")
        .when(col("names").isNull() | ~has_required_headers, "bad_header")
    )
    return compute_once(
        files_df, places=struct(*positions), file_problem=rejection_reason
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line, preserving quotes; null unless it has exactly five well-formed fields."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    is_well_formed = (size(fields) == len(HEADER_TO_COLUMN)) & (
        array_join(fields, ",") == line
    )
    return when(is_well_formed, fields)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _line_rejection_reason() -> Column:
    def is_invalid_number(col_name: str) -> Column:
        return ~col(col_name).isin(*NULL_VALUES) & parse_decimal(col(col_name)).isNull()

    return (
        when(col("fields").isNull(), "bad_shape")
        .when(~regex_full_match(col("geoid"), "[0-9]+"), "bad_geoid")
        .when((col("geo_name") == "") | (col("variable") == ""), "missing_text")
        .when(is_invalid_number("estimate") | is_invalid_number("moe"), "bad_number")
    )
