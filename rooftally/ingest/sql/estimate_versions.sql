WITH candidates AS (
    SELECT acs_year, geoid, variable, estimate, moe, issued_at AS valid_from, correction_id
    FROM corrections
    QUALIFY correction_id = max(correction_id) OVER (
        PARTITION BY acs_year, geoid, variable, issued_at
    )
    UNION
    SELECT acs_year, geoid, variable, estimate, moe, NULL, NULL
    FROM observations SEMI JOIN corrections USING (acs_year, geoid, variable)
),
versions AS (
    SELECT * FROM candidates
    WINDOW timeline AS (PARTITION BY acs_year, geoid, variable ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1
        OR estimate IS DISTINCT FROM lag(estimate) OVER timeline
        OR moe IS DISTINCT FROM lag(moe) OVER timeline
)
SELECT
    acs_year, geoid, variable, (row_number() OVER timeline)::INTEGER AS version, estimate, moe,
    valid_from, lead(valid_from) OVER timeline AS valid_to, correction_id
FROM versions
WINDOW timeline AS (PARTITION BY acs_year, geoid, variable ORDER BY valid_from NULLS FIRST)
