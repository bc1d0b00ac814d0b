WITH source AS (
    SELECT 0 AS scope, * FROM (${delivered_values})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY acs_year, geoid, variable
        ORDER BY fetched_at DESC, is_extract DESC, delivery_id DESC, place DESC
    )
),
kept_history AS (SELECT 0 AS scope, * FROM (${stored_rows}))
SELECT * EXCLUDE (scope) FROM (${merged_rows})
