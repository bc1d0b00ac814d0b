SELECT acs_year, geoid, variable, estimate, string_split(geo_name, ', ')[1] AS own_name
FROM observations
