SELECT
    acs_year, geoid, variable, estimate,
    string_split(label, '!!')[2] AS segment_2,
    string_split(label, '!!')[4] AS segment_4,
    string_split(label, '!!')[5] AS segment_5
FROM (${labelled_observations})
