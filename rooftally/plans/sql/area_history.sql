-- The stored rows under a name, or in a map a GEOID, that the observations in `area` have had.
WITH names AS (
    WITH source AS (SELECT * FROM area)
    SELECT DISTINCT geo_level, geoid, county_name, short_name FROM (${shown_observations})
)
SELECT 0 AS scope, * FROM (${stored_rows})
WHERE CASE
    WHEN indicator LIKE '%_by_tract'
        THEN geoid IN (SELECT geoid FROM names WHERE geo_level = 'tract')
    WHEN indicator IN (
        'housing_by_tenure_type', 'total_housing_units', 'median_home_value',
        'median_gross_rent', 'owner_value_distribution'
    ) THEN geography IN (SELECT short_name FROM names WHERE geo_level <> 'tract')
    ELSE geography IN (SELECT county_name FROM names WHERE geo_level = 'county')
END
