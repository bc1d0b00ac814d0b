-- Merging releases one after the other gives the same rows as merging them at once.
WITH kept_history AS (${dashboard_sheet_history}),
covered AS (SELECT dashboard_id AS scope, * FROM (${dashboard_observations})),
live AS (
    WITH source AS (SELECT * FROM covered WHERE acs_year IN (2017, 2018))
    SELECT * FROM (${merged_rows})
),
preview AS (
    WITH source AS (SELECT * FROM covered WHERE acs_year IN (2017, 2018, 2019))
    SELECT * FROM (${merged_rows})
)
SELECT scope AS dashboard_id, * EXCLUDE (scope) FROM (
    SELECT *, true AS published FROM (FROM preview INTERSECT FROM live)
    UNION ALL
    SELECT *, false FROM (FROM preview EXCEPT FROM live)
)
