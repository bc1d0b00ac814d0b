SELECT DISTINCT
    acs_year, (acs_year - 4) || '-' || acs_year AS period,
    table_id, geoid, geo_name, variable, estimate, moe
FROM observations
WHERE geo_level = 'county' AND table_id IN ('S1811', 'DP04') AND acs_year BETWEEN 2015 AND 2019
