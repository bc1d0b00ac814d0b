WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
sets AS (
    SELECT
        *,
        row_number() OVER (ORDER BY doc_id, line_no) AS turn,
        list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM lines
),
words AS (SELECT turn, len(words) AS size, unnest(words) AS word FROM sets),
removed AS (
    SELECT DISTINCT later.turn, true AS is_removed
    FROM words AS later JOIN words AS earlier USING (word)
    WHERE earlier.turn < later.turn
        AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.turn, earlier.turn, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
)
SELECT
    doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '')
    END AS text,
    count(line) AS n_lines,
    coalesce(list(line_no ORDER BY line_no) FILTER (is_removed), []) AS removed_lines
FROM documents LEFT JOIN sets USING (doc_id) LEFT JOIN removed USING (turn)
GROUP BY doc_id
