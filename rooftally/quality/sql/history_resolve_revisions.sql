SELECT
    indicator, geoid, geography, period, dim_1, dim_2,
    first(h.measure_1 ORDER BY batch DESC, row_id) AS measure_1,
    first(h.measure_2 ORDER BY batch DESC, row_id) AS measure_2,
    count(*) AS copies,
    count(DISTINCT (round(h.measure_1, 4), round(h.measure_2, 4))) AS versions,
    first(row_id ORDER BY batch DESC, row_id) AS newest_row_id,
    first(row_id ORDER BY h.measure_1 DESC NULLS LAST, batch DESC, row_id) AS largest_row_id
FROM indicator_history AS h
GROUP BY ALL
