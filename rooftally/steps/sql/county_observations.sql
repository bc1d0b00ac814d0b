SELECT * FROM observations SEMI JOIN (${fetched_tables}) USING (geo_level, table_id)
WHERE geo_level = 'county'
