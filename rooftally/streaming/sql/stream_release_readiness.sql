WITH arrived AS (
    SELECT
        acs_year, state_fips, county_fips,
        coalesce(list(DISTINCT table_id) FILTER (geo_level = 'county'), []) AS county_tables,
        count(DISTINCT geoid) FILTER (geo_level = 'tract') AS tracts
    FROM observations
    WHERE geo_level IN ('county', 'tract')
    GROUP BY ALL
)
SELECT
    acs_year, state_fips, county_fips,
    [
        id FOR id IN ['B25001', 'B25106', 'DP04', 'S1811', 'S1903', 'S2503']
        IF NOT list_contains(county_tables, id)
    ] AS missing_tables,
    tracts,
    len(missing_tables) = 0 AND tracts > 0 AS ready
FROM arrived
