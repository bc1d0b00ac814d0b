WITH RECURSIVE entries AS (${worded_variables}),
by_wording AS (
    SELECT a.acs_year, a.variable, b.variable AS successor
    FROM entries AS a JOIN entries AS b USING (table_id, wording)
    WHERE b.acs_year = a.acs_year + 1
),
forward_links AS (
    SELECT * FROM by_wording
    UNION ALL
    SELECT a.acs_year, a.variable, b.variable
    FROM entries AS a JOIN entries AS b ON a.variable = b.variable AND b.acs_year = a.acs_year + 1
    WHERE NOT EXISTS (
        SELECT 1 FROM by_wording AS w
        WHERE w.acs_year = a.acs_year AND a.variable IN (w.variable, w.successor)
    )
),
links (acs_year, variable, other_year, other_variable) AS (
    SELECT acs_year, variable, acs_year + 1, successor FROM forward_links
    UNION ALL
    SELECT acs_year + 1, successor, acs_year, variable FROM forward_links
),
reached (acs_year, variable, origin) AS (
    SELECT acs_year, variable, struct_pack(acs_year, variable) FROM entries
    UNION
    SELECT other_year, other_variable, origin FROM reached JOIN links USING (acs_year, variable)
),
origins AS (SELECT acs_year, variable, min(origin) AS origin FROM reached GROUP BY ALL)
SELECT DISTINCT
    acs_year, geoid, variable, estimate,
    origin.acs_year AS origin_year, origin.variable AS origin_variable
FROM observations LEFT JOIN origins USING (acs_year, variable)
