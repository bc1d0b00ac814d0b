SELECT dashboard_id, table_id, geo_level, geoid, geo_name, variable, estimate, moe
FROM (${dashboard_observations}) JOIN (${fetched_tables}) USING (geo_level, table_id)
WHERE acs_year = 2019
