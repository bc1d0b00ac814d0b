"""Explicit table schemas. Types are never inferred, so codes keep their leading zeros."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


OBSERVATIONS = schema(
    acs_year=INT,
    table_id=TEXT,
    geo_level=TEXT,
    state_fips=TEXT,
    county_fips=TEXT,
    geoid=TEXT,
    geo_name=TEXT,
    variable=TEXT,
    estimate=DOUBLE,
    moe=DOUBLE,
)
# Deduplication key: observations that match on these columns are repeated fetches of one value.
OBSERVATION_KEY = ("acs_year", "geoid", "variable")
COUNTY_KEY = ("state_fips", "county_fips")

VARIABLE_CATALOG = schema(
    acs_year=INT, dataset=TEXT, variable=TEXT, label=TEXT, concept=TEXT
)
VARIABLE_KEY = ("acs_year", "variable")

STATE_NAMES = schema(state_fips=TEXT, state_name=TEXT, state_abbr=TEXT)
CODE_SETS = schema(set_id=LONG, label=TEXT, variables=TEXTS)
DASHBOARDS = schema(
    dashboard_id=LONG, state_fips=TEXT, county_fips=TEXT, place_prefixes=TEXTS
)

# Common schema for all indicators; columns that an indicator does not use are null.
INDICATOR_VALUES = schema(
    geoid=TEXT,
    geography=TEXT,
    period=TEXT,
    dim_1=TEXT,
    dim_2=TEXT,
    measure_1=DOUBLE,
    measure_2=DOUBLE,
)
DIMENSIONS = ("dim_1", "dim_2")
MEASURES = ("measure_1", "measure_2")
FIGURE_KEY = ("indicator", "geoid", "geography", "period", *DIMENSIONS)
COMMON_LAYOUT = (*FIGURE_KEY, *MEASURES)
INDICATOR_HISTORY = schema(
    schema(row_id=LONG, indicator=TEXT, batch=INT), INDICATOR_VALUES
)

SHEET_ROWS = schema(
    tab_id=LONG, row_no=INT, dashboard_id=LONG, indicator=TEXT, cells=TEXTS
)
CORRECTIONS = schema(
    schema(correction_id=LONG), OBSERVATIONS, issued_at=TIMESTAMP, received_at=TIMESTAMP
)

REQUEST = schema(table_id=TEXT, geo_level=TEXT, state_fips=TEXT, county_fips=TEXT)
EXTRACT_FILES = schema(
    schema(file_id=LONG, year_text=TEXT), REQUEST, fetched_at=TIMESTAMP, body=TEXT
)
SURVEY_RESPONSES = schema(
    schema(response_id=LONG, acs_year=INT),
    REQUEST,
    fetched_at=TIMESTAMP,
    status_code=INT,
    body=TEXT,
)

INPUT_SCHEMAS = {
    "observations": OBSERVATIONS,
    "variable_catalog": VARIABLE_CATALOG,
    "state_names": STATE_NAMES,
    "code_sets": CODE_SETS,
    "dashboards": DASHBOARDS,
    "indicator_history": INDICATOR_HISTORY,
    "sheet_rows": SHEET_ROWS,
    "corrections": CORRECTIONS,
    "extract_files": EXTRACT_FILES,
    "survey_responses": SURVEY_RESPONSES,
    "crosscheck_responses": SURVEY_RESPONSES,
}
