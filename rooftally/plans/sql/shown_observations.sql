-- The distinct rows of `source` with their label, period and three kinds of display name.
SELECT
    o.*,
    c.label,
    string_split(c.label, '!!') AS path,
    (acs_year - 4) || '-' || acs_year AS period,
    regexp_replace(regexp_replace(geo_name, ' city', ''), ' town', '') AS stripped_name,
    coalesce(regexp_replace(geo_name, regexp_escape(state_name), state_abbr), geo_name)
        AS county_name,
    coalesce(regexp_replace(stripped_name, regexp_escape(state_name), state_abbr), stripped_name)
        AS short_name,
    string_split(geo_name, ', ')[1] AS tract_name
FROM (SELECT DISTINCT * FROM source) AS o
LEFT JOIN variable_catalog AS c USING (acs_year, variable)
LEFT JOIN state_names USING (state_fips)
