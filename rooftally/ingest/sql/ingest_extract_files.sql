SELECT
    try_cast(year_text AS INTEGER) AS acs_year,
    table_id, geo_level, state_fips, county_fips, geoid, geo_name, variable,
    try_cast(estimate AS DOUBLE) AS estimate,
    try_cast(moe AS DOUBLE) AS moe,
    file_id
FROM (${checked_extract_lines})
WHERE reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY year_text, geoid, variable ORDER BY fetched_at DESC, file_id DESC, line_no DESC
)
