WITH given AS (
    SELECT
        indicator,
        count(*) FILTER (is_central) AS stored_rows,
        count(*) FILTER (NOT is_central) AS imported_rows,
        count(*) FILTER (NOT is_usable) AS quarantined_rows,
        count(*) FILTER (is_usable AND is_repaired) AS repaired_rows
    FROM (SELECT indicator FROM (${display_headers}))
    LEFT JOIN (${repaired_histories}) USING (indicator)
    GROUP BY indicator
),
united AS (
    SELECT indicator, count(*) AS merged, count(*) FILTER (from_history = 0) AS sheet_only
    FROM (${consolidate_history})
    GROUP BY indicator
)
SELECT
    given.*,
    coalesce(merged, 0) AS merged_rows,
    coalesce(sheet_only, 0) AS sheet_only_rows,
    stored_rows + imported_rows - quarantined_rows - merged_rows AS dropped_rows
FROM given LEFT JOIN united USING (indicator)
