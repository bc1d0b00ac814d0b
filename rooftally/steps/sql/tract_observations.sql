SELECT * FROM observations WHERE geo_level = 'tract' AND table_id = 'DP04'
