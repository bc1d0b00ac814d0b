WITH source AS (SELECT 0 AS scope, * FROM observations WHERE acs_year = 2019),
kept_history AS (SELECT 0 AS scope, * FROM (${stored_rows}))
SELECT * EXCLUDE (scope) FROM (${merged_rows})
