SELECT
    if(variable = 'DP04_0089', 'median_home_value_by_tract', 'median_gross_rent_by_tract')
        AS indicator,
    geoid,
    string_split(geo_name, ', ')[1] AS tract,
    (acs_year - 4) || '-' || acs_year AS period,
    estimate AS value
FROM observations
WHERE geo_level = 'tract' AND variable IN ('DP04_0089', 'DP04_0134')
EXCEPT
SELECT indicator, geoid, geography, period, measure_1 FROM indicator_history
