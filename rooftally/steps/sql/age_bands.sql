SELECT
    acs_year, geoid, variable, estimate,
    CASE WHEN contains(label, ' BY AGE')
        THEN regexp_replace(regexp_replace(string_split(label, '!!')[4], ' to ', '-'), ' years', '')
    END AS age
FROM (${labelled_observations})
