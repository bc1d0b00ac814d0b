WITH nodes AS (
    SELECT
        acs_year, variable, split_part(variable, '_', 1) AS table_id,
        string_split(replace(label, ':', ''), '!!') AS path
    FROM variable_catalog
    WHERE starts_with(label, 'Estimate!!') AND NOT contains(label, 'Median')
),
counts AS (SELECT DISTINCT * FROM observations WHERE table_id IN ('DP04', 'B25095', 'B25106'))
SELECT
    total.acs_year, total.geoid, total.variable, total.estimate,
    count(*) AS children,
    sum(part.estimate) AS children_sum,
    total.estimate - children_sum AS difference
FROM counts AS total
JOIN nodes AS parent ON (parent.acs_year, parent.variable) = (total.acs_year, total.variable)
JOIN nodes AS child
    ON child.acs_year = parent.acs_year AND child.table_id = parent.table_id
        AND child.path[:-2] = parent.path
LEFT JOIN counts AS part
    ON part.acs_year = total.acs_year AND part.geoid = total.geoid
        AND part.variable = child.variable
GROUP BY total.acs_year, total.geoid, total.variable, total.estimate
HAVING count(part.estimate) = count(*) AND abs(difference) > 0.5
