SELECT
    acs_year, table_id, geo_level,
    count(DISTINCT (geoid, variable)) AS stored_rows,
    count(DISTINCT geoid) AS geographies,
    count(DISTINCT (geoid, variable)) FILTER (estimate IS NULL) AS null_estimates,
    min(geoid) AS first_geoid,
    count(*) - stored_rows AS repeats_dropped
FROM observations
GROUP BY acs_year, table_id, geo_level
