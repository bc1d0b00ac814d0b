SELECT
    acs_year, geoid,
    regexp_extract(label, '^(.*)!!', 1) AS distribution,
    count(*) AS brackets,
    count(*) - count(estimate) AS null_brackets,
    round(coalesce(sum(estimate), 0), 4) AS total
FROM (SELECT DISTINCT * FROM observations) JOIN variable_catalog USING (acs_year, variable)
WHERE contains(label, 'Percent') AND NOT contains(label, 'Median') AND (
    table_id = 'S2503' AND contains(label, '!!HOUSEHOLD INCOME')
    OR table_id = 'DP04' AND contains(label, 'VALUE!!Owner-occupied units!!')
)
GROUP BY ALL
HAVING total < 99 OR total > 101
