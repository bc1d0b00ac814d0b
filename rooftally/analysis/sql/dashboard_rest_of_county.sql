WITH covered AS (
    SELECT * FROM (${dashboard_observations})
    WHERE variable IN ('B25001_001', 'DP04_0046', 'DP04_0047')
)
SELECT
    dashboard_id, acs_year, variable,
    county.estimate AS county_total,
    count(place.geoid) AS places,
    if(count(place.estimate) = places, coalesce(sum(place.estimate), 0), NULL) AS places_total,
    county_total - places_total AS rest,
    if(county_total > 0, 100 * places_total / county_total, NULL) AS places_share
FROM (SELECT * FROM covered WHERE geo_level = 'county') AS county
LEFT JOIN (SELECT * FROM covered WHERE geo_level = 'place') AS place
    USING (dashboard_id, acs_year, variable)
GROUP BY dashboard_id, acs_year, variable, county.estimate
