WITH source AS (SELECT * FROM observations),
spans AS (
    SELECT
        geoid, geo_name, geo_level, state_fips,
        if(geo_level = 'tract', tract_name, short_name) AS shown,
        min(acs_year) AS first_year,
        max(acs_year) AS last_year
    FROM (${shown_observations})
    GROUP BY ALL
)
SELECT
    geoid, geo_name, first_year, last_year,
    shown AS label,
    CASE
        WHEN geo_level = 'tract' THEN shown
        WHEN state_name IS NULL THEN geo_name
        ELSE regexp_replace(
            geo_name, '( city| town)?, ' || regexp_escape(state_name) || '$', ', ' || state_abbr
        )
    END AS safe_label,
    CASE WHEN geo_level <> 'tract'
        THEN count(DISTINCT geoid) OVER (PARTITION BY shown, geo_level = 'tract')
    END AS shared_by
FROM spans LEFT JOIN state_names USING (state_fips)
