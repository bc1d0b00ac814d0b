-- Every data line of a usable extract, and line 0 of an unusable one, with the reason if it is bad.
WITH files AS (
    SELECT DISTINCT *, string_split(replace(body, e'\r\n', e'\n'), e'\n') AS texts
    FROM extract_files
),
lines AS (
    SELECT file_id, generate_subscripts(texts, 1)::INTEGER AS line_no, unnest(texts) AS line
    FROM files
),
split AS (
    SELECT
        *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,){5}') AS has_five_fields,
        [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM lines
    WHERE line <> ''
),
headers AS (
    SELECT file_id, line_no AS header_no, if(has_five_fields, fields, []) AS header
    FROM split
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
),
judged AS (
    SELECT
        * EXCLUDE (body, texts),
        CASE
            WHEN NOT regexp_full_match(coalesce(year_text, ''), '[0-9]{4}') THEN 'bad_year'
            WHEN header IS NULL THEN 'empty'
            WHEN list_sort(header) <> ['GEOID', 'NAME', 'estimate', 'moe', 'variable']
                THEN 'bad_header'
        END AS problem
    FROM files LEFT JOIN headers USING (file_id)
),
cells AS (
    SELECT
        *,
        fields[list_position(header, 'GEOID')] AS geoid,
        fields[list_position(header, 'NAME')] AS geo_name,
        fields[list_position(header, 'variable')] AS variable,
        nullif(nullif(fields[list_position(header, 'estimate')], ''), 'NA') AS estimate,
        nullif(nullif(fields[list_position(header, 'moe')], ''), 'NA') AS moe
    FROM judged JOIN split USING (file_id)
    WHERE problem IS NULL AND line_no > header_no
)
SELECT
    *,
    CASE
        WHEN NOT has_five_fields THEN 'bad_shape'
        WHEN NOT regexp_full_match(geoid, '[0-9]+') THEN 'bad_geoid'
        WHEN geo_name = '' OR variable = '' THEN 'missing_text'
        WHEN NOT regexp_full_match(estimate, ${decimal_pattern}) THEN 'bad_number'
        WHEN NOT regexp_full_match(moe, ${decimal_pattern}) THEN 'bad_number'
    END AS reason
FROM cells
UNION ALL BY NAME
SELECT file_id, 0 AS line_no, problem AS reason FROM judged WHERE problem IS NOT NULL
