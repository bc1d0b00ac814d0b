SELECT acs_year, geoid, variable, estimate, population IS NOT NULL AS is_burden_code
FROM (${burden_populations})
