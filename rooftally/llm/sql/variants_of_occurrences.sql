-- The spelling variants among the words of `occurrences`. Two words are one edit apart if they are
-- equal without their letters at one place, or if one of them without a letter is the other.
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
),
shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
insertions AS (
    SELECT shortened.word, words.word AS other FROM shortened JOIN words ON rest = words.word
),
near AS (
    SELECT a.word, b.word AS other
    FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word != b.word
    UNION SELECT word, other FROM insertions
    UNION SELECT other, word FROM insertions
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS form, max(n) AS form_n
    FROM near JOIN words ON other = words.word
    GROUP BY near.word
),
formed AS (
    SELECT
        word,
        n,
        coalesce(n_near, 0) AS n_near,
        CASE WHEN form_n >= 5 * n THEN form END AS form,
        CASE WHEN form_n >= 5 * n THEN form_n END AS form_n
    FROM words LEFT JOIN best USING (word)
),
roots AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, root FROM formed JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN roots USING (word)
