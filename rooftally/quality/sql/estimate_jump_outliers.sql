WITH positive AS (SELECT DISTINCT * FROM observations WHERE estimate > 0),
earlier AS (SELECT acs_year + 1 AS acs_year, geoid, variable, estimate AS previous FROM positive),
centred AS (
    SELECT
        *,
        ln(estimate / previous)
            - median(ln(estimate / previous)) OVER (PARTITION BY acs_year, geo_level, variable)
            AS excess
    FROM positive JOIN earlier USING (acs_year, geoid, variable)
),
scaled AS (
    SELECT *, median(abs(excess)) OVER (PARTITION BY acs_year, geo_level, variable) AS spread
    FROM centred
)
SELECT acs_year, geoid, variable, geo_level, previous, estimate, excess / (1.4826 * spread) AS score
FROM scaled
WHERE spread >= 0.000001 AND abs(score) > 6
