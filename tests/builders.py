"""Builders for small test tables. All names and values in the tests are synthetic."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rooftally.schemas import INPUT_SCHEMAS
from rooftally.sources.tables import Tables

STATES = [{"state_fips": "01", "state_name": "Abalia", "state_abbr": "AB"}]


def timestamp_at(hours):
    """Return the UTC timestamp ``hours`` after a fixed base time."""
    return datetime(2021, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def county(variable, estimate, **overrides):
    """Build a county observation, defaulting to Oak County in 2019."""
    return {
        "acs_year": 2019,
        "table_id": variable.split("_")[0],
        "geo_level": "county",
        "state_fips": "01",
        "county_fips": "001",
        "geoid": "01001",
        "geo_name": "Oak County, Abalia",
        "variable": variable,
        "estimate": estimate,
        **overrides,
    }


def place(name, variable, estimate, **overrides):
    """Build an observation for a place in Abalia, with a geoid derived from its name."""
    geography = {"geoid": f"01{sum(name.encode()):05d}", "geo_name": f"{name}, Abalia"}
    return county(
        variable, estimate, geo_level="place", county_fips=None, **geography | overrides
    )


def tract(number, variable, estimate, county_fips="001", **overrides):
    """Build a census tract observation."""
    geography = {
        "geo_level": "tract",
        "county_fips": county_fips,
        "geoid": f"01{county_fips}{number:06d}",
        "geo_name": f"Census Tract {number}, Oak County, Abalia",
    }
    return county(variable, estimate, **geography | overrides)


def make_correction(correction_id, hours, observation):
    """Build a correction from ``observation``, issued and received at the given hour offset."""
    timestamps = {"issued_at": timestamp_at(hours), "received_at": timestamp_at(hours)}
    return {"correction_id": correction_id, **timestamps, **observation}


def make_catalog_entry(variable, label, acs_year=2019):
    """Build a variable catalog entry."""
    return {
        "acs_year": acs_year,
        "dataset": "acs5",
        "variable": variable,
        "label": label,
    }


def history(indicator, *rows):
    """Build history rows with sequential IDs, defaulting to Oak County for 2015-2019."""
    defaults = {"indicator": indicator, "batch": 1, "geography": "Oak County, AB"}
    return [
        {"row_id": row_id, "period": "2015-2019", **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]


def make_extract_file(file_id, body, hours=0, **overrides):
    """Build a raw CSV extract record, defaulting to the 2020 release."""
    request_fields = {"table_id": "B25001", "geo_level": "county", "state_fips": "01"}
    fetch_fields = {
        "file_id": file_id,
        "year_text": "2020",
        "fetched_at": timestamp_at(hours),
        "body": body,
    }
    return request_fields | fetch_fields | overrides


def make_sheet_tab(dashboard_id, indicator, *rows):
    """Build the rows of a dashboard's only spreadsheet tab, header first."""
    tab = {"tab_id": dashboard_id, "dashboard_id": dashboard_id, "indicator": indicator}
    return [
        {**tab, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, start=1)
    ]


def write_rows(path, table_name, rows):
    """Write ``rows`` as one Parquet file with the schema of the input table ``table_name``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def make_tables(spark, base_dir, **rows_by_table):
    """Write the input tables and return their catalog. Defaults to one state and otherwise empty tables."""
    for table_name in INPUT_SCHEMAS:
        rows = rows_by_table.get(
            table_name, STATES if table_name == "state_names" else []
        )
        write_rows(base_dir / "data" / f"{table_name}.parquet", table_name, rows)
    return Tables(spark, str(base_dir / "data"))


def collect_tuples(df):
    """Collect a DataFrame's rows as a list of tuples."""
    return [tuple(row) for row in df.collect()]


def collect_row_counts(df):
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(collect_tuples(df))


def read_stored_rows(table):
    """Read the rows of a versioned table's current files in filename order, without Spark."""
    part_files = sorted(Path(table.folders()[-1]).glob("part-*"))
    rows_per_file = [pq.ParquetFile(path).read().to_pylist() for path in part_files]
    return [tuple(row.values()) for file_rows in rows_per_file for row in file_rows]


def get_file_mtimes(directory):
    """Map every file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
