-- Each row of `claimed` with the number of `known` rows for its figure, and whether one agrees.
SELECT
    h.row_id, h.indicator, h.period,
    count(d.indicator) AS sources,
    CASE
        WHEN sources = 0 THEN 'no_source'
        WHEN bool_or(
            (coalesce(h.measure_1, d.measure_1) IS NULL OR abs(h.measure_1 - d.measure_1) < 1e-4)
            AND
            (coalesce(h.measure_2, d.measure_2) IS NULL OR abs(h.measure_2 - d.measure_2) < 1e-4)
        ) THEN 'match'
        ELSE 'differs'
    END AS status
FROM claimed AS h
LEFT JOIN known AS d
    ON h.indicator = d.indicator
        AND h.geoid IS NOT DISTINCT FROM d.geoid
        AND h.geography IS NOT DISTINCT FROM d.geography
        AND h.period IS NOT DISTINCT FROM d.period
        AND h.dim_1 IS NOT DISTINCT FROM d.dim_1
        AND h.dim_2 IS NOT DISTINCT FROM d.dim_2
GROUP BY h.row_id, h.indicator, h.period
