WITH counts AS (
    SELECT DISTINCT *, string_split(replace(label, ':', ''), '!!') AS path
    FROM observations JOIN variable_catalog USING (acs_year, variable)
    WHERE geo_level = 'county' AND table_id = 'B25106'
),
parents AS (
    SELECT * FROM counts QUALIFY variable = min(variable) OVER (PARTITION BY acs_year, geoid, path)
),
pairs AS (
    SELECT
        c.acs_year, c.geoid, c.variable, c.path[3] AS tenure, c.path[4] AS income_bracket,
        c.estimate AS burdened, p.estimate AS households,
        c.moe * p.estimate AS a, p.moe * c.estimate AS b
    FROM counts AS c
    LEFT JOIN parents AS p ON p.acs_year = c.acs_year AND p.geoid = c.geoid AND p.path = c.path[:4]
    WHERE len(c.path) = 5 AND starts_with(c.path[5], '30 percent')
)
SELECT
    * EXCLUDE (a, b),
    CASE WHEN households > 0 THEN 100 * burdened / households END AS rate,
    CASE WHEN households > 0
        THEN 100 * sqrt(if(a * a < b * b, a * a + b * b, a * a - b * b)) / households ** 2
    END AS rate_moe
FROM pairs
