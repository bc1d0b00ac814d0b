-- Distances between the sources of each language, and each source's fifty most overused terms,
-- from the full table of sources by kept terms.
WITH docs AS MATERIALIZED (
    SELECT
        row_number() OVER () AS document,
        coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT
        document,
        lang,
        source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
kept AS (
    SELECT lang, term, count(*) AS lang_count
    FROM uses
    GROUP BY ALL
    HAVING count(DISTINCT document) >= 30
),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, lang_count, coalesce(n, 0) AS n
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL)
        USING (lang, source, term)
),
shares AS (
    SELECT
        *,
        1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER own AS p,
        1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER own AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT
    lang,
    source,
    part,
    item,
    value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
