SELECT acs_year, geoid, variable, estimate, (acs_year - 4) || '-' || acs_year AS period
FROM observations
