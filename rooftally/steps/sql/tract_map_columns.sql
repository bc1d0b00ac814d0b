SELECT
    if(variable = 'DP04_0089', 'median_home_value_by_tract', 'median_gross_rent_by_tract')
        AS indicator,
    geoid,
    string_split(geo_name, ', ')[1] AS geography,
    (acs_year - 4) || '-' || acs_year AS period,
    estimate AS measure_1
FROM observations
WHERE geo_level = 'tract' AND variable IN ('DP04_0089', 'DP04_0134')
