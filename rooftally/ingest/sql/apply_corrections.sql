WITH winners AS (
    SELECT * EXCLUDE (correction_id, issued_at, received_at), correction_id
    FROM corrections
    QUALIFY 1 = row_number() OVER (
        PARTITION BY acs_year, geoid, variable ORDER BY issued_at DESC, correction_id DESC
    )
)
SELECT *, 'updated' AS action FROM winners SEMI JOIN observations USING (acs_year, geoid, variable)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN observations USING (acs_year, geoid, variable)
UNION ALL
SELECT DISTINCT *, NULL, 'kept'
FROM observations ANTI JOIN winners USING (acs_year, geoid, variable)
