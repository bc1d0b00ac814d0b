WITH counts AS (
    SELECT DISTINCT
        acs_year, geoid, variable,
        string_split(label, '!!')[4] AS segment,
        list_position(${value_brackets}, segment) AS place,
        coalesce(estimate, 0) AS units
    FROM observations JOIN variable_catalog USING (acs_year, variable)
    WHERE table_id = 'DP04' AND contains(label, 'VALUE!!Owner-occupied units!!')
        AND NOT contains(label, 'Median') AND NOT contains(label, 'Percent')
)
SELECT
    acs_year, geoid, (row_number() OVER rising)::INTEGER AS position, variable,
    if(place IS NULL, NULL, segment) AS bracket,
    units,
    CASE WHEN sum(units) OVER geography > 0
        THEN 100 * sum(units) OVER rising / sum(units) OVER geography
    END AS cumulative_share
FROM counts
WINDOW
    geography AS (PARTITION BY acs_year, geoid),
    rising AS (PARTITION BY acs_year, geoid ORDER BY place NULLS LAST, variable)
