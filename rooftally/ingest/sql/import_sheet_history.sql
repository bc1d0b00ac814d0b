WITH trimmed AS (
    SELECT * REPLACE ([nullif(trim(cell, ' '), '') FOR cell IN cells] AS cells) FROM sheet_rows
),
texts AS (
    SELECT
        tab_id, row_no, dashboard_id, indicator,
        list_contains(header, h.geography) AND list_contains(header, h.period) AS is_usable,
        h.geoid IS NOT NULL AS is_map,
        if(is_map, cells[list_position(header, h.geoid)], NULL) AS geoid,
        cells[list_position(header, h.geography)] AS geography,
        cells[list_position(header, h.period)] AS period,
        if(h.dim_1 IS NULL, NULL, cells[list_position(header, h.dim_1)]) AS dim_1,
        if(h.dim_2 IS NULL, NULL, cells[list_position(header, h.dim_2)]) AS dim_2,
        regexp_replace(cells[list_position(header, h.measure_1)], '[$,%]', '', 'g') AS measure_1,
        regexp_replace(
            if(h.measure_2 IS NULL, NULL, cells[list_position(header, h.measure_2)]),
            '[$,%]', '', 'g'
        ) AS measure_2
    FROM trimmed
    LEFT JOIN (SELECT tab_id, cells AS header FROM trimmed WHERE row_no = 1) USING (tab_id)
    LEFT JOIN (${display_headers}) AS h USING (indicator)
    WHERE row_no <> 1 AND list_count(cells) > 0
),
judged AS (
    SELECT
        *,
        CASE
            WHEN is_usable IS NOT TRUE THEN 'bad_tab'
            WHEN is_map AND regexp_full_match(geoid, '[0-9]{11,}') IS NOT TRUE THEN 'bad_geoid'
            WHEN NOT regexp_full_match(measure_1, ${decimal_pattern}) THEN 'bad_number'
            WHEN NOT regexp_full_match(measure_2, ${decimal_pattern}) THEN 'bad_number'
            ELSE 'ok'
        END AS status
    FROM texts
)
SELECT
    tab_id, row_no, dashboard_id, status, indicator, geoid, geography, period, dim_1, dim_2,
    try_cast(measure_1 AS DOUBLE) AS measure_1, try_cast(measure_2 AS DOUBLE) AS measure_2
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT tab_id, row_no, dashboard_id, status, indicator FROM judged WHERE status <> 'ok'
