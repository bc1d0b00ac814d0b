SELECT geography, period AS year, measure_1 AS home_value
FROM (${refresh_all})
WHERE indicator = 'median_home_value'
