WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM texts
),
windows AS (
    SELECT
        *,
        string_agg(word, ' ') OVER twenty AS passage,
        count(*) OVER twenty = 20 AS is_whole
    FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT
        doc_id, place, word,
        is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT
        *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM repeats
),
spans AS (
    SELECT doc_id, {'start': min(place), 'stop': max(place) + 1} AS span
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
        FROM covered WHERE is_removed
    )
    GROUP BY doc_id, run
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256,
    (SELECT coalesce(list(span ORDER BY span), []) FROM spans WHERE spans.doc_id = texts.doc_id)
        AS removed_spans
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
