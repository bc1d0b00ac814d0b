WITH placed AS (
    SELECT *, ${dashboard_place} AS place
    FROM indicator_history
    WHERE indicator IN (SELECT indicator FROM (${display_headers}))
),
first_copies AS (
    SELECT * FROM placed
    QUALIFY place = min(place) OVER (
        PARTITION BY indicator, geoid, geography, period, dim_1, dim_2, measure_1, measure_2
    )
)
SELECT
    row_number() OVER (PARTITION BY indicator ORDER BY place) AS position,
    row_id, indicator, geoid, geography, period, dim_1, dim_2, measure_1, measure_2
FROM first_copies
