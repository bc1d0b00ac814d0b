SELECT
    acs_year, variable, coalesce(state_fips, 'all') AS area,
    count(*) AS counties,
    count(*) - count(estimate) AS missing,
    coalesce(sum(estimate), 0) AS total,
    CASE WHEN count(estimate + moe) = count(estimate)
        THEN sqrt(sum(moe * moe) FILTER (estimate IS NOT NULL))
    END AS total_moe
FROM (SELECT DISTINCT * FROM observations)
WHERE geo_level = 'county' AND table_id IN ('B25001', 'B25095', 'B25106')
GROUP BY acs_year, variable, ROLLUP (state_fips)
