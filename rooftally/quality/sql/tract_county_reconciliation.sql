SELECT
    acs_year, state_fips, county_fips, variable,
    max(estimate) FILTER (geo_level = 'county') AS county_estimate,
    count(*) FILTER (geo_level = 'tract') AS tracts,
    count(*) FILTER (geo_level = 'tract' AND estimate IS NULL) AS null_tracts,
    coalesce(sum(estimate) FILTER (geo_level = 'tract'), 0) AS tract_sum,
    county_estimate - tract_sum AS difference,
    CASE
        WHEN county_estimate IS NULL THEN 'no_county'
        WHEN tracts = 0 THEN 'no_tracts'
        WHEN abs(difference) <= 0.5 THEN 'ok'
        WHEN null_tracts > 0 THEN 'incomplete'
        ELSE 'mismatch'
    END AS status
FROM (SELECT DISTINCT * FROM observations) JOIN variable_catalog USING (acs_year, variable)
WHERE table_id = 'DP04' AND geo_level IN ('county', 'tract')
    AND starts_with(label, 'Estimate!!') AND NOT contains(label, 'Median')
GROUP BY acs_year, state_fips, county_fips, variable
