SELECT
    acs_year, geoid, variable, estimate,
    regexp_matches(label, '^Percent( Estimate)?!!') AS has_percent_heading
FROM (${labelled_observations})
