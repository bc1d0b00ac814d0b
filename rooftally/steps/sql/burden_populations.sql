SELECT acs_year, geoid, variable, estimate, population
FROM observations LEFT JOIN (${burden_codes}) USING (variable)
