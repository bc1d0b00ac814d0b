-- With every fetched row as a scope of its own, each derived row stands for one selected row.
WITH source AS (
    SELECT struct_pack(acs_year, geoid, variable, fetch_no := row_number() OVER ()) AS scope, *
    FROM observations
)
SELECT scope.acs_year, scope.geoid, scope.variable, indicator, dim_1, dim_2 FROM (${derived_rows})
