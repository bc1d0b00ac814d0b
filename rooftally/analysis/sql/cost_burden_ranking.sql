WITH shares AS (
    SELECT acs_year, population, geoid, state_fips, round(sum(estimate), 4) AS percentage
    FROM (SELECT DISTINCT * FROM observations) JOIN (${burden_codes}) USING (variable)
    WHERE geo_level = 'county'
    GROUP BY ALL
    HAVING count(estimate) = 2
)
SELECT
    *,
    rank() OVER (PARTITION BY acs_year, population, state_fips ORDER BY percentage DESC)
        AS state_rank,
    rank() OVER (PARTITION BY acs_year, population ORDER BY percentage DESC) AS national_rank
FROM shares
QUALIFY state_rank <= 10
