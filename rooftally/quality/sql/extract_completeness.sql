SELECT
    acs_year, geoid, table_id, geo_level,
    count(*) AS expected,
    count(*) FILTER (is_present IS NULL) AS missing,
    list(variable ORDER BY variable) FILTER (is_present IS NULL) AS missing_variables
FROM (SELECT DISTINCT acs_year, geoid, geo_level FROM observations)
JOIN (${fetched_tables}) USING (geo_level)
JOIN (SELECT *, split_part(variable, '_', 1) AS table_id FROM variable_catalog)
    USING (acs_year, table_id)
LEFT JOIN (SELECT DISTINCT acs_year, geoid, variable, true AS is_present FROM observations)
    USING (acs_year, geoid, variable)
GROUP BY ALL
HAVING missing > 0
