SELECT geography, period AS year, dim_1 AS decade, measure_1 AS units
FROM (${refresh_all})
WHERE indicator = 'units_by_decade_built'
