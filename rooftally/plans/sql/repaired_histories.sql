-- Every row of both histories after its repair, with whether that changed its text or fell short.
WITH both_histories AS (
    SELECT *, true AS is_central, 'ok' AS status FROM (${stored_rows})
    UNION ALL BY NAME
    SELECT *, false AS is_central FROM (${import_sheet_history})
),
repaired AS (
    SELECT
        indicator,
        nullif(trim(geoid, ' '), '') AS geoid,
        nullif(trim(geography, ' '), '') AS geography,
        if(
            regexp_full_match(trim(period, ' '), '[0-9]{4}'),
            (try_cast(period AS INTEGER) - 4) || '-' || trim(period, ' '),
            replace(trim(period, ' '), '–', '-')
        ) AS period,
        nullif(trim(dim_1, ' '), '') AS dim_1,
        nullif(trim(dim_2, ' '), '') AS dim_2,
        round(measure_1, 4) AS measure_1,
        round(measure_2, 4) AS measure_2,
        is_central,
        status,
        [raw.geoid, raw.geography, raw.period, raw.dim_1, raw.dim_2] AS texts
    FROM both_histories AS raw
)
SELECT
    * EXCLUDE (status, texts),
    texts IS DISTINCT FROM [geoid, geography, period, dim_1, dim_2] AS is_repaired,
    status = 'ok'
        AND geography IS NOT NULL
        AND (geoid IS NOT NULL OR indicator NOT LIKE '%_by_tract')
        AND regexp_full_match(coalesce(period, ''), '[0-9]{4}-[0-9]{4}') AS is_usable
FROM repaired
