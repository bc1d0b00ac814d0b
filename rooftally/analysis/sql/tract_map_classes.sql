WITH medians AS (
    SELECT DISTINCT * FROM observations
    WHERE acs_year = 2019 AND variable IN ('DP04_0089', 'DP04_0134')
),
counties AS (
    SELECT variable, state_fips, county_fips, estimate AS county_estimate
    FROM medians WHERE geo_level = 'county' AND estimate > 0
)
SELECT
    geoid, variable, estimate,
    CASE WHEN estimate IS NOT NULL
        THEN 1 + 5 * (rank() OVER (county ORDER BY estimate) - 1) // count(estimate) OVER county
    END::INTEGER AS county_class,
    CASE WHEN estimate IS NOT NULL
        THEN 1 + 5 * (rank() OVER (nation ORDER BY estimate) - 1) // count(estimate) OVER nation
    END::INTEGER AS national_class,
    estimate / county_estimate AS county_ratio
FROM medians LEFT JOIN counties USING (variable, state_fips, county_fips)
WHERE geo_level = 'tract'
WINDOW county AS (PARTITION BY variable, state_fips, county_fips), nation AS (PARTITION BY variable)
