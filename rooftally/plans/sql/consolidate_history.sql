WITH counted AS (
    SELECT
        * EXCLUDE (is_central, is_repaired, is_usable),
        count(*) FILTER (is_central) AS from_history,
        count(*) FILTER (NOT is_central) AS from_sheets
    FROM (${repaired_histories})
    WHERE is_usable
    GROUP BY ALL
)
SELECT * FROM counted
QUALIFY indicator <> 'cost_burden_by_tenure' OR 1 = row_number() OVER (
    PARTITION BY indicator, geography, period, dim_1 ORDER BY measure_1 DESC NULLS LAST
)
