SELECT
    geography, period AS year, dim_1 AS poverty_status, dim_2 AS disability_status,
    measure_1 AS percent
FROM (${refresh_all})
WHERE indicator = 'disability_by_poverty'
