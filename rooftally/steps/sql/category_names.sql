SELECT
    acs_year, geoid, variable, estimate,
    regexp_replace(string_split(label, '!!')[4], ':', '') AS category
FROM (${labelled_observations})
