-- Scope y holds the tables as they stand after the refresh of release y.
WITH runs AS (
    SELECT acs_year AS run, lag(acs_year) OVER (ORDER BY acs_year) AS run_before
    FROM (SELECT DISTINCT acs_year FROM observations)
),
source AS (SELECT run AS scope, o.* FROM observations AS o JOIN runs ON acs_year <= run),
kept_history AS (
    SELECT unnest((SELECT list(run) FROM runs)) AS scope, * FROM (${stored_rows})
),
after_run AS (${merged_rows}),
before_run AS (
    SELECT run, a.* EXCLUDE (scope) FROM after_run AS a JOIN runs ON scope = run_before
    UNION ALL
    SELECT * FROM kept_history WHERE scope = (SELECT min(run) FROM runs)
),
added AS (SELECT * FROM after_run EXCEPT SELECT * FROM before_run),
listed AS (
    SELECT run, unnest((SELECT list(indicator) FROM (${display_headers}))) AS indicator FROM runs
)
SELECT
    run AS acs_year,
    indicator,
    (SELECT count(*) FROM after_run WHERE scope = run AND indicator = l.indicator)
        AS published_rows,
    (SELECT count(*) FROM added WHERE scope = run AND indicator = l.indicator) AS added_rows
FROM listed AS l
