SELECT
    acs_year, geoid, variable,
    CASE WHEN NOT is_percent THEN estimate END AS units,
    CASE WHEN is_percent THEN estimate END AS percentage
FROM (${percent_flags})
