WITH source AS (SELECT 0 AS scope, * FROM observations WHERE acs_year = 2019)
SELECT * EXCLUDE (scope), false AS is_stored FROM (${derived_rows})
UNION ALL
SELECT *, true FROM (${stored_rows})
