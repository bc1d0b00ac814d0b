WITH merged AS (${refresh_all}),
earlier AS (${stored_rows}),
added AS (SELECT * FROM merged EXCEPT SELECT * FROM earlier),
counts AS (
    SELECT
        indicator,
        (SELECT count(*) FROM earlier WHERE indicator = h.indicator) AS stored_rows,
        (SELECT count(*) FROM merged WHERE indicator = h.indicator) AS merged_rows,
        (SELECT count(*) FROM added WHERE indicator = h.indicator) AS added_rows
    FROM (${display_headers}) AS h
)
SELECT *, stored_rows + added_rows - merged_rows AS dropped_rows FROM counts
