-- The beginnings of place names that the dashboards of one county list.
SELECT DISTINCT prefix FROM (
    SELECT unnest(place_prefixes) AS prefix FROM dashboards
    WHERE state_fips = '17' AND county_fips = '113'
)
WHERE prefix <> ''
