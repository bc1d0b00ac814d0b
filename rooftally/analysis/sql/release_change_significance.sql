WITH unambiguous AS (
    SELECT * FROM (${worded_variables})
    QUALIFY count(*) OVER (PARTITION BY acs_year, table_id, wording) = 1
),
figures AS (
    SELECT DISTINCT * FROM observations JOIN unambiguous USING (acs_year, table_id, variable)
    WHERE estimate IS NOT NULL
)
SELECT
    geoid, later.variable, earlier.variable AS old_variable,
    earlier.estimate AS old_estimate,
    later.estimate AS new_estimate,
    round(later.estimate - earlier.estimate, 4) AS change,
    round(sqrt(earlier.moe * earlier.moe + later.moe * later.moe), 4) AS change_moe,
    abs(change) > change_moe AS significant
FROM figures AS earlier JOIN figures AS later USING (geoid, table_id, wording)
WHERE earlier.acs_year = 2014 AND later.acs_year = 2019
