SELECT acs_year, geoid, variable, estimate, population
FROM observations JOIN (${burden_codes}) USING (variable)
