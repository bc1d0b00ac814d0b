WITH found AS (
    SELECT
        dashboard_id,
        coalesce(bool_or(geo_level = 'county'), false) AS has_county,
        count(DISTINCT geoid) FILTER (geo_level = 'tract') AS tracts,
        count(DISTINCT geoid) FILTER (geo_level = 'place') AS places,
        coalesce(list(DISTINCT geo_name) FILTER (geo_level = 'place'), []) AS place_names,
        coalesce(any_value(place_prefixes), []) AS prefixes
    FROM dashboards
    LEFT JOIN (SELECT * FROM (${dashboard_observations}) WHERE acs_year = 2019) USING (dashboard_id)
    GROUP BY dashboard_id
)
SELECT
    dashboard_id, has_county, tracts, places,
    [
        prefix FOR prefix IN list_sort(list_distinct(prefixes))
        IF prefix <> '' AND len([name FOR name IN place_names IF starts_with(name, prefix)]) = 0
    ] AS unmatched_prefixes
FROM found
