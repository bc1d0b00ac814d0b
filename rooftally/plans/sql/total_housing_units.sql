SELECT geography, period AS year, measure_1 AS total_units
FROM (${refresh_all})
WHERE indicator = 'total_housing_units'
