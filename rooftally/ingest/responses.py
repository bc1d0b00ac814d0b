"""Parse stored statistics API responses from wide JSON tables into long-format observations.

A response is an array of arrays: a header, then one array per geography with an estimate (``...E``)
and a margin of error (``...M``) for each variable.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    json_object_keys,
    left,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from rooftally import schemas
from rooftally.codes import COUNTY, PLACE, TRACT
from rooftally.functions.text import parse_decimal
from rooftally.ingest.store import PARTITION_COLUMNS
from rooftally.operators.blocks import repartition_for_explode
from rooftally.operators.columns import compute_once
from rooftally.operators.dedup import max_row_per_key
from rooftally.schemas import INT, LONG, OBSERVATION_KEY, TEXT, TIMESTAMP
from rooftally.sources.versioned import VersionedTable, rebalance_by_partition

# The header fields whose values are concatenated into the GEOID at each geography level.
GEOID_PARTS = {
    COUNTY: ("state", "county"),
    PLACE: ("state", "place"),
    TRACT: ("state", "county", "tract"),
}
# The API encodes missing values as sentinels such as -666666666; this is the largest of them.
MAX_NULL_SENTINEL = -111_111_111
HTTP_OK = 200

DECODED_SCHEMA = schemas.schema(
    schemas.OBSERVATIONS, response_id=LONG, fetched_at=TIMESTAMP
)
REJECTED_SCHEMA = schemas.schema(
    response_id=LONG, array_no=INT, reason=TEXT, content=TEXT
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class ResponseTables:
    """The observations table decoded from stored responses, and its quarantine table."""

    spark: SparkSession
    folder: str

    @property
    def decoded(self) -> VersionedTable:
        """The latest fetch of each observation, partitioned by release, table and geography level."""
        return VersionedTable(
            self.spark, f"{self.folder}/observations", DECODED_SCHEMA, PARTITION_COLUMNS
        )

    @property
    def rejected(self) -> VersionedTable:
        """Invalid arrays and invalid responses (``array_no`` 0), with their rejection reasons."""
        return VersionedTable(
            self.spark, f"{self.folder}/rejected_responses", REJECTED_SCHEMA
        )

    def rebuild(self, responses: DataFrame) -> None:
        """Overwrite both tables with the rows parsed from ``responses``."""
        exploded = explode_responses(responses).persist()
        try:
            self.decoded.replace(
                rebalance_by_partition(to_observations(exploded), PARTITION_COLUMNS)
            )
            self.rejected.replace(exploded.filter(col("reason").isNotNull()))
        finally:
            exploded.unpersist()


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per geography, or one row with ``array_no`` 0 if invalid.

    Rejected rows have a ``reason`` and their raw ``content``.
    """
    parsed = compute_once(
        repartition_for_explode(responses, "response_id"),
        table=_parse_table(col("body")),
    )
    parsed = compute_once(parsed, header=get("table", 0))
    parsed = compute_once(
        parsed, problem=_response_rejection_reason(), variables=_header_variables()
    )
    valid_table = when(col("problem").isNull(), col("table"))
    exploded = compute_once(
        parsed.select("*", posexplode_outer(valid_table).alias("index", "cells")),
        geoid=_build_geoid(col("cells")),
        geo_name=_cell(col("cells"), "NAME"),
    ).filter("index IS NULL OR index > 0")
    reason = (
        when(col("problem").isNotNull(), col("problem"))
        .when(size("cells") != size("header"), "bad_length")
        .when(col("geoid").isNull() | col("geo_name").isNull(), "missing_geography")
    )
    return exploded.select(
        "response_id",
        "acs_year",
        *schemas.REQUEST.names,
        "fetched_at",
        "geoid",
        "geo_name",
        "variables",
        "cells",
        coalesce("index", lit(0)).alias("array_no"),
        reason.alias("reason"),
        when(reason.isNotNull(), coalesce(to_json("cells"), "body")).alias("content"),
    )


def to_observations(exploded: DataFrame) -> DataFrame:
    """Unpivot the valid rows of ``explode_responses``, keeping the latest fetch per observation."""
    unpivoted = (
        exploded.filter(col("reason").isNull())
        .select("*", inline("variables"))
        .withColumns(
            {
                "estimate": _parse_numeric_cell("estimate_index"),
                "moe": _parse_numeric_cell("moe_index"),
            }
        )
        .select(*DECODED_SCHEMA.names, "array_no")
    )
    return max_row_per_key(
        unpivoted, OBSERVATION_KEY, ["fetched_at", "response_id", "array_no"]
    )


def _parse_table(body: Column) -> Column:
    """Parse the body as a JSON array of arrays, returning null if it is anything else.

    ``from_json`` ignores trailing content after a complete value. To detect it, the body is wrapped
    in an object, followed by a field holding the body's digest. The body cannot forge that field,
    and trailing content that is itself valid JSON shows up as a third key.
    """
    digest = sha2(body, 256)
    wrapped = concat(lit('{"rows":'), body, lit(',"end":"'), digest, lit('"}'))
    parsed = from_json(
        wrapped, "rows array<array<string>>, end string", _STRICT_JSON_OPTIONS
    )
    is_fully_parsed = (parsed["end"] == digest) & (size(json_object_keys(wrapped)) == 2)
    return when(
        is_fully_parsed & forall(parsed["rows"], lambda row: row.isNotNull()),
        parsed["rows"],
    )


def _response_rejection_reason() -> Column:
    header = col("header")
    names = array_compact(header)
    has_unique_names = size(array_distinct(names)) == size(names)
    has_required_fields = (
        _build_geoid(header).isNotNull() & _cell(header, "NAME").isNotNull()
    )
    return (
        when(col("status_code") != HTTP_OK, "failed_request")
        .when(col("table").isNull(), "unreadable")
        .when(~(has_required_fields & has_unique_names), "bad_header")
    )


def _header_variables() -> Column:
    """Return each header variable with its estimate index and its MOE index (-1 if absent)."""

    def to_variable_struct(name: Column, index: Column) -> Column:
        variable = left(name, length(name) - 1)
        moe_index = array_position("header", concat(variable, lit("M"))) - 1
        entry = struct(
            variable.alias("variable"),
            index.alias("estimate_index"),
            moe_index.alias("moe_index"),
        )
        return when(name.endswith("E") & (name != "NAME"), entry)

    return array_compact(transform("header", to_variable_struct))


def _cell(cells: Column, name: str) -> Column:
    return get(cells, array_position("header", name) - 1)


def _build_geoid(cells: Column) -> Column:
    return coalesce(
        *(
            when(
                col("geo_level") == level,
                concat(*(_cell(cells, part) for part in parts)),
            )
            for level, parts in GEOID_PARTS.items()
        )
    )


def _parse_numeric_cell(index_col: str) -> Column:
    number = parse_decimal(get("cells", col(index_col)))
    return when(number > MAX_NULL_SENTINEL, number)
