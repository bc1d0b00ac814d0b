WITH source AS (SELECT 0 AS scope, * FROM observations WHERE acs_year BETWEEN 2015 AND 2019)
SELECT
    geography, period AS year, dim_1 AS poverty_status, dim_2 AS disability_status,
    measure_1 AS percent
FROM (${derived_rows})
WHERE indicator = 'disability_by_poverty'
