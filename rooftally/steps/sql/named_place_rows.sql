SELECT dashboard_id, o.*
FROM observations AS o JOIN dashboards USING (state_fips)
WHERE geo_level = 'place'
    AND list_bool_or([prefix <> '' AND starts_with(geo_name, prefix) FOR prefix IN place_prefixes])
