-- The tables fetched for each geography level.
SELECT geo_level, unnest(ids) AS table_id
FROM (VALUES
    ('county', ['S2503', 'S1903', 'S1811', 'DP04', 'B25001', 'B25064', 'B25095', 'B25106']),
    ('place', ['DP04', 'B25001']),
    ('tract', ['DP04'])
) AS fetched (geo_level, ids)
