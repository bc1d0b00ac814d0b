WITH source AS (
    SELECT dashboard_id AS scope, * FROM (${dashboard_observations}) WHERE acs_year = 2019
),
kept_history AS (${dashboard_sheet_history})
SELECT scope AS dashboard_id, * EXCLUDE (scope) FROM (${merged_rows})
