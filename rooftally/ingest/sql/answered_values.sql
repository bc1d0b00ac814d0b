-- Every value in the good arrays of the usable rows of `responses`.
WITH answers AS (
    SELECT
        * EXCLUDE (body),
        CASE WHEN json_valid(body) THEN from_json(body, '[["VARCHAR"]]') END AS arrays,
        arrays[1] AS header
    FROM responses
    WHERE status_code = 200
),
geographies AS (
    SELECT * EXCLUDE (arrays), generate_subscripts(arrays, 1) AS array_no, unnest(arrays) AS cells
    FROM answers
    WHERE list_count(arrays) = len(arrays) AND list_unique(header) = list_count(header)
),
named AS (
    SELECT
        *,
        cells[list_position(header, 'state')] || CASE geo_level
            WHEN 'county' THEN cells[list_position(header, 'county')]
            WHEN 'place' THEN cells[list_position(header, 'place')]
            WHEN 'tract'
                THEN cells[list_position(header, 'county')] || cells[list_position(header, 'tract')]
        END AS geoid,
        cells[list_position(header, 'NAME')] AS geo_name,
        unnest(header) AS heading
    FROM geographies
    WHERE array_no > 1 AND len(cells) = len(header)
),
numbers AS (
    SELECT
        *,
        heading[:-2] AS variable,
        [
            if(regexp_full_match(cell, ${decimal_pattern}), try_cast(cell AS DOUBLE), NULL)
            FOR cell IN [
                cells[list_position(header, heading)],
                cells[list_position(header, heading[:-2] || 'M')]
            ]
        ] AS pair
    FROM named
    WHERE geoid IS NOT NULL AND geo_name IS NOT NULL AND heading LIKE '%E' AND heading <> 'NAME'
)
SELECT
    acs_year, table_id, geo_level, state_fips, county_fips, geoid, geo_name, variable,
    if(pair[1] > -111111111, pair[1], NULL) AS estimate,
    if(pair[2] > -111111111, pair[2], NULL) AS moe,
    response_id, fetched_at, array_no
FROM numbers
