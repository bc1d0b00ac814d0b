WITH full_list AS (${county_prefixes}),
first_run AS (
    WITH prefixes AS (FROM full_list WHERE prefix < (SELECT max(prefix) FROM full_list)),
    area AS (${area_observations}),
    kept_history AS (${area_history}),
    source AS (SELECT * FROM area WHERE acs_year = 2018)
    SELECT * FROM (${merged_rows})
),
second_run AS (
    WITH prefixes AS (FROM full_list),
    kept_history AS (FROM first_run),
    source AS (SELECT * FROM (${area_observations}) WHERE acs_year = 2019)
    SELECT * FROM (${merged_rows})
)
SELECT * EXCLUDE (scope) FROM (
    SELECT *, true AS carried_over FROM (FROM second_run INTERSECT FROM first_run)
    UNION ALL
    SELECT *, false FROM (FROM second_run EXCEPT FROM first_run)
)
