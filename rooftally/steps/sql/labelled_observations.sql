SELECT acs_year, geoid, variable, estimate, label, concept
FROM observations LEFT JOIN variable_catalog USING (acs_year, variable)
