-- With every observation as a scope of its own, each derived row stands for one selected row.
WITH source AS (
    SELECT struct_pack(acs_year, geoid, variable, estimate) AS scope, * FROM observations
),
selected AS (
    SELECT
        unnest(scope),
        indicator,
        (h.dim_1 IS NOT NULL AND d.dim_1 IS NULL) OR (h.dim_2 IS NOT NULL AND d.dim_2 IS NULL)
            AS lacks_dimension
    FROM (${derived_rows}) AS d JOIN (${display_headers}) AS h USING (indicator)
),
listed AS (
    SELECT acs_year, unnest((SELECT list(indicator) FROM (${display_headers}))) AS indicator
    FROM (SELECT DISTINCT acs_year FROM observations)
)
SELECT
    acs_year, indicator,
    count(geoid) AS selected_rows,
    count(DISTINCT variable) AS variables,
    count(DISTINCT geoid) AS geographies,
    count(geoid) - count(estimate) AS null_estimates,
    count(*) FILTER (lacks_dimension) AS null_dimensions,
    selected_rows > 0 AND null_dimensions = 0 AS passed
FROM listed LEFT JOIN selected USING (acs_year, indicator)
GROUP BY acs_year, indicator
