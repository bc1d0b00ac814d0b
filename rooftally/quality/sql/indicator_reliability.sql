-- With every observation as a scope of its own, each derived row stands for one selected row.
WITH source AS (
    SELECT
        struct_pack(
            acs_year, geoid, variable, error := if(estimate > 0, moe / 1.645 / estimate, NULL)
        ) AS scope,
        *
    FROM observations
)
SELECT
    scope.acs_year, indicator, scope.geoid,
    count(*) AS estimates,
    count(*) - count(scope.error) AS unrated,
    count(*) FILTER (scope.error > 0.4) AS unreliable,
    max(scope.error) AS worst_relative_error
FROM (${derived_rows})
GROUP BY 1, 2, 3
