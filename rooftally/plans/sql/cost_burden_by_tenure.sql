SELECT geography, period AS year, dim_1 AS population, measure_1 AS percentage
FROM (${refresh_all})
WHERE indicator = 'cost_burden_by_tenure'
