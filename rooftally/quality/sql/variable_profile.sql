SELECT
    acs_year, variable,
    CASE
        WHEN count(label) = 0 THEN 'unlabelled' WHEN count(geoid) = 0 THEN 'unfetched' ELSE 'ok'
    END AS status,
    count(geoid) AS raw_rows,
    count(DISTINCT geoid) AS geographies,
    count(DISTINCT geoid) FILTER (estimate IS NULL) AS null_estimates,
    count(DISTINCT geoid) FILTER (estimate > 0 AND moe > estimate / 2) AS unreliable,
    min(estimate) AS min_estimate,
    max(estimate) AS max_estimate
FROM observations FULL JOIN variable_catalog USING (acs_year, variable)
GROUP BY acs_year, variable
