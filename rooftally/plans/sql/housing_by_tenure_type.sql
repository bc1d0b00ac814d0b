SELECT geography, period AS year, dim_1 AS type, measure_1 AS percent
FROM (${refresh_all})
WHERE indicator = 'housing_by_tenure_type'
