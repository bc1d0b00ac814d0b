WITH source AS (SELECT 0 AS scope, * FROM observations),
known AS (SELECT DISTINCT * FROM (${derived_rows})),
claimed AS (SELECT * FROM indicator_history)
${audited_rows}
