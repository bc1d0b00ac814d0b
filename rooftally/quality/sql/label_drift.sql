WITH earlier AS (SELECT acs_year + 1 AS acs_year, variable, label FROM variable_catalog),
changes AS (
    SELECT
        acs_year, variable,
        CASE
            WHEN earlier.label IS NULL THEN 'added'
            WHEN later.label IS NULL THEN 'removed'
            ELSE 'relabelled'
        END AS change,
        earlier.label AS old_label,
        later.label AS new_label
    FROM earlier FULL JOIN variable_catalog AS later USING (acs_year, variable)
    WHERE earlier.label IS DISTINCT FROM later.label
)
SELECT
    *,
    (
        SELECT min(e.variable) FROM earlier AS e
        WHERE e.acs_year = c.acs_year AND e.label = c.new_label AND e.variable <> c.variable
            AND split_part(e.variable, '_', 1) = split_part(c.variable, '_', 1)
    ) AS moved_from,
    (
        SELECT count(DISTINCT geoid) FROM observations AS o
        WHERE o.acs_year = c.acs_year AND o.variable = c.variable
    ) AS affected_rows
FROM changes AS c
WHERE acs_year IN (SELECT acs_year FROM earlier INTERSECT SELECT acs_year FROM variable_catalog)
