WITH brackets (variable, low, high) AS (VALUES
    ('DP04_0081', 0, 50000), ('DP04_0082', 50000, 100000), ('DP04_0083', 100000, 150000),
    ('DP04_0084', 150000, 200000), ('DP04_0085', 200000, 300000), ('DP04_0086', 300000, 500000),
    ('DP04_0087', 500000, 1000000), ('DP04_0088', 1000000, 1000000)
),
counts AS (
    SELECT
        *,
        unnest(['county', 'state', 'nation']) AS area_level,
        unnest([state_fips || county_fips, state_fips, 'all']) AS area
    FROM (SELECT DISTINCT * FROM observations) JOIN brackets USING (variable)
    WHERE geo_level = 'tract' AND estimate > 0
),
pooled AS (
    SELECT acs_year, area_level, area, low, high, sum(estimate) AS units FROM counts GROUP BY ALL
),
running AS (
    SELECT
        *,
        sum(units) OVER (PARTITION BY acs_year, area_level, area) AS homes,
        sum(units) OVER (PARTITION BY acs_year, area_level, area ORDER BY low) - units AS cheaper
    FROM pooled
)
SELECT
    acs_year, area_level, area, homes,
    low + (high - low) * (homes / 2 - cheaper) / units AS median_value
FROM running
WHERE cheaper < homes / 2 AND cheaper + units >= homes / 2
