SELECT acs_year, geoid, variable, estimate, regexp_replace(label, ' to ', '-') AS hyphenated
FROM (${labelled_observations})
