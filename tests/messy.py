"""Build a dirty copy of the generated tables that still satisfies their invariants."""

from pathlib import Path

import duckdb

from rooftally.schemas import INPUT_SCHEMAS

# Per table: (key, nullable columns, whether duplicate rows are allowed). Rows that share a key
# must be corrupted identically.
_CORRUPTION_SPECS = {
    "observations": (
        "acs_year, geoid, variable",
        ["county_fips", "estimate", "moe"],
        True,
    ),
    "corrections": ("correction_id", ["county_fips", "estimate", "moe"], True),
    "extract_files": ("file_id", ["year_text", "county_fips", "body"], True),
    "survey_responses": ("response_id", ["county_fips", "body"], False),
    "variable_catalog": ("acs_year, variable", ["concept"], False),
    "indicator_history": (
        "row_id",
        ["geoid", "geography", "period", "dim_1", "dim_2", "measure_1", "measure_2"],
        False,
    ),
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, reordering rows and injecting a small share of nulls and duplicates."""
    for table_name in INPUT_SCHEMAS:
        query = f"SELECT * FROM '{source_dir}/{table_name}.parquet'"
        if table_name in _CORRUPTION_SPECS:
            key, nullable_columns, allow_duplicates = _CORRUPTION_SPECS[table_name]
            nullify_exprs = ", ".join(
                f"if(hash({key}, '{column}') % 37 = 0, NULL, {column}) AS {column}"
                for column in nullable_columns
            )
            query = f"SELECT * REPLACE ({nullify_exprs}) FROM ({query})"
            if allow_duplicates:
                query = f"{query} UNION ALL {query} WHERE hash({key}) % 11 = 0"
            query = f"SELECT * FROM ({query}) ORDER BY hash({key}, 'order')"
        duckdb.execute(f"COPY ({query}) TO '{target_dir}/{table_name}.parquet'")
    return str(target_dir)
