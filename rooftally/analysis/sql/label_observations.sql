SELECT
    acs_year, geoid, variable, estimate, dataset, concept, label,
    string_split(label, '!!')[2] AS segment_2,
    string_split(label, '!!')[4] AS segment_4,
    string_split(label, '!!')[5] AS segment_5,
    contains(label, 'Percent') AS is_percent,
    CASE WHEN label IS NOT NULL THEN label IS DISTINCT FROM label_2019 END AS differs_from_2019
FROM (SELECT DISTINCT * FROM observations)
LEFT JOIN variable_catalog USING (acs_year, variable)
LEFT JOIN (SELECT variable, label AS label_2019 FROM variable_catalog WHERE acs_year = 2019)
    USING (variable)
