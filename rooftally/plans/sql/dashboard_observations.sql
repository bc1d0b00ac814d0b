-- Every distinct observation with each dashboard that covers it.
SELECT dashboard_id, o.*
FROM observations AS o JOIN dashboards USING (state_fips, county_fips)
WHERE geo_level <> 'place'
UNION
SELECT dashboard_id, o.*
FROM observations AS o
JOIN (SELECT dashboard_id, state_fips, unnest(place_prefixes) AS prefix FROM dashboards)
    USING (state_fips)
WHERE geo_level = 'place' AND prefix <> '' AND starts_with(geo_name, prefix)
