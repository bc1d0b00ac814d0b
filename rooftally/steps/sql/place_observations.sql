SELECT * FROM observations WHERE geo_level = 'place' AND table_id IN ('DP04', 'B25001')
