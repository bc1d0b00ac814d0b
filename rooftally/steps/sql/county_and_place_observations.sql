SELECT * FROM observations WHERE geo_level = 'county' AND table_id IN ('DP04', 'B25001')
UNION ALL
${place_observations}
