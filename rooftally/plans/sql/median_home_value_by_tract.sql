SELECT geoid, geography AS tract, period AS year, measure_1 AS home_value
FROM (${refresh_all})
WHERE indicator = 'median_home_value_by_tract'
