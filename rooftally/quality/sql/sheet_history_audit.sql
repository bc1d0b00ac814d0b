WITH known AS (SELECT DISTINCT * EXCLUDE (row_id, batch) FROM indicator_history),
claimed AS (
    SELECT struct_pack(tab_id, row_no) AS row_id, * FROM (${import_sheet_history})
    WHERE status = 'ok'
)
SELECT unnest(row_id), * EXCLUDE (row_id) FROM (${audited_rows})
