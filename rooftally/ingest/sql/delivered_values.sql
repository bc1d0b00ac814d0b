-- Every good value of either channel, with where and when it was fetched.
WITH responses AS (FROM survey_responses UNION ALL BY NAME FROM crosscheck_responses)
SELECT
    try_cast(year_text AS INTEGER) AS acs_year,
    table_id, geo_level, state_fips, county_fips, geoid, geo_name, variable,
    try_cast(estimate AS DOUBLE) AS estimate,
    try_cast(moe AS DOUBLE) AS moe,
    file_id AS delivery_id, fetched_at, line_no AS place, true AS is_extract
FROM (${checked_extract_lines})
WHERE reason IS NULL
UNION ALL
SELECT *, false FROM (${answered_values})
