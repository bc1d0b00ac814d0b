SELECT
    acs_year, geoid, variable, correction_id, issued_at, estimate, moe,
    count(*) OVER same_estimate AS revisions
FROM (SELECT DISTINCT * FROM corrections)
WINDOW same_estimate AS (PARTITION BY acs_year, geoid, variable)
QUALIFY row_number() OVER (same_estimate ORDER BY issued_at DESC, correction_id DESC) = 1
