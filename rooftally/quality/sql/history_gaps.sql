WITH present AS (
    SELECT indicator, geoid, geography, try_cast(period[6:] AS INTEGER) AS release
    FROM indicator_history
    WHERE regexp_full_match(period, '[0-9]{4}-[0-9]{4}')
),
missing AS (
    SELECT indicator, geoid, geography, unnest(range(min(release), 2020))::INTEGER AS release
    FROM present GROUP BY indicator, geoid, geography
    EXCEPT
    SELECT * FROM present
),
runs AS (
    SELECT
        *,
        release - row_number() OVER (PARTITION BY indicator, geoid, geography ORDER BY release)
            AS run
    FROM missing
)
SELECT
    indicator, geoid, geography,
    min(release) AS first_missing, max(release) AS last_missing, last_missing = 2019 AS lapsed
FROM runs
GROUP BY indicator, geoid, geography, run
