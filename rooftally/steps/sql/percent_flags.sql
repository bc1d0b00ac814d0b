SELECT acs_year, geoid, variable, estimate, contains(label, 'Percent') AS is_percent
FROM (${labelled_observations})
