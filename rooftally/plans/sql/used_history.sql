-- The history of the fourteen indicators, with null in the columns that each does not use.
SELECT
    row_id,
    indicator,
    batch,
    if(h.geoid IS NULL, NULL, s.geoid) AS geoid,
    s.geography,
    s.period,
    if(h.dim_1 IS NULL, NULL, s.dim_1) AS dim_1,
    if(h.dim_2 IS NULL, NULL, s.dim_2) AS dim_2,
    s.measure_1,
    if(h.measure_2 IS NULL, NULL, s.measure_2) AS measure_2
FROM indicator_history AS s JOIN (${display_headers}) AS h USING (indicator)
