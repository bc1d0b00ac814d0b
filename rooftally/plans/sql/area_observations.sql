-- The observations of that county, and of the places that start with one of `prefixes`.
SELECT 0 AS scope, * FROM observations
WHERE state_fips = '17' AND (
    county_fips = '113'
    OR geo_level = 'place' AND EXISTS (FROM prefixes WHERE starts_with(geo_name, prefix))
)
