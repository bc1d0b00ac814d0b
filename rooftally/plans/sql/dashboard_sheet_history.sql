-- The usable spreadsheet rows of the known dashboards.
SELECT dashboard_id, indicator, geoid, geography, period, dim_1, dim_2, measure_1, measure_2
FROM (${import_sheet_history})
WHERE status = 'ok' AND dashboard_id IN (SELECT dashboard_id FROM dashboards)
