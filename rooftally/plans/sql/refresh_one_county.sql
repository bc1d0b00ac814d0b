WITH prefixes AS (${county_prefixes}),
area AS (${area_observations}),
kept_history AS (${area_history}),
source AS (SELECT * FROM area WHERE acs_year = 2019)
SELECT * EXCLUDE (scope) FROM (${merged_rows})
