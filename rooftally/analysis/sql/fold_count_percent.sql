WITH lines AS (
    SELECT DISTINCT *, regexp_replace(variable, 'P$', '') AS line
    FROM observations WHERE table_id = 'DP04'
)
SELECT
    acs_year, geoid, line,
    coalesce(counts.estimate, 0) AS units,
    coalesce(shares.estimate, 0) AS percentage,
    counts.moe AS units_moe,
    shares.moe AS percentage_moe,
    counts.estimate IS NOT NULL AND shares.estimate IS NOT NULL AS complete
FROM (SELECT * FROM lines WHERE variable = line) AS counts
FULL JOIN (SELECT * FROM lines WHERE variable <> line) AS shares USING (acs_year, geoid, line)
