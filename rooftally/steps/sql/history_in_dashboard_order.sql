SELECT
    row_number() OVER (PARTITION BY indicator ORDER BY place) AS position,
    row_id, batch, indicator, geoid, geography, period, dim_1, dim_2, measure_1, measure_2
FROM (SELECT *, ${dashboard_place} AS place FROM (${stored_history}))
