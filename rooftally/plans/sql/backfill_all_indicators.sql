WITH source AS (SELECT 0 AS scope, * FROM observations WHERE acs_year BETWEEN 2015 AND 2019)
SELECT DISTINCT * EXCLUDE (scope) FROM (${derived_rows})
