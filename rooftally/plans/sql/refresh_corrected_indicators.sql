WITH source AS (
    SELECT 'removed' AS scope, * FROM observations WHERE acs_year = 2019
    UNION ALL
    SELECT 'added', * EXCLUDE (correction_id, action) FROM (${apply_corrections})
    WHERE acs_year = 2019
)
SELECT
    min(scope) AS change, indicator, geoid, geography, period, dim_1, dim_2, measure_1, measure_2
FROM (${derived_rows})
GROUP BY ALL
HAVING count(DISTINCT scope) = 1
