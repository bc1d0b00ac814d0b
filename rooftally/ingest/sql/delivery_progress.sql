WITH delivered AS (
    SELECT DISTINCT acs_year, state_fips, table_id, geo_level, geoid, true AS is_delivered
    FROM (${delivered_values})
),
expected AS (
    SELECT DISTINCT
        acs_year + 1 AS acs_year, state_fips, table_id, geo_level, geoid, true AS is_expected
    FROM observations
    WHERE observations.acs_year + 1 IN (SELECT acs_year FROM delivered)
)
SELECT
    acs_year, state_fips, table_id, geo_level,
    count(is_expected) AS expected,
    count(is_delivered) AS delivered,
    count(*) - count(is_delivered) AS outstanding,
    count(*) - count(is_expected) AS unexpected
FROM delivered FULL JOIN expected USING (acs_year, state_fips, table_id, geo_level, geoid)
GROUP BY ALL
