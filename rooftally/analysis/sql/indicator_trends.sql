WITH points AS (
    SELECT
        indicator, geoid, geography, dim_1, dim_2,
        try_cast(period[6:] AS INTEGER) AS release,
        first(measure_1 ORDER BY batch DESC, row_id) AS value
    FROM indicator_history
    WHERE measure_1 IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-[0-9]{4}')
    GROUP BY ALL
)
SELECT
    *,
    lag(release) OVER series AS previous_release,
    (value - lag(value) OVER series) / (release - previous_release) AS yearly_change,
    if(first(value) OVER series > 0, 100 * value / first(value) OVER series, NULL) AS index_value
FROM points
WINDOW series AS (PARTITION BY indicator, geoid, geography, dim_1, dim_2 ORDER BY release)
