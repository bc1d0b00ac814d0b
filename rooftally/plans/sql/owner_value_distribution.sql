SELECT
    geography, period AS years, dim_1 AS value, measure_1 AS distribution,
    measure_2 AS estimated_units
FROM (${refresh_all})
WHERE indicator = 'owner_value_distribution'
