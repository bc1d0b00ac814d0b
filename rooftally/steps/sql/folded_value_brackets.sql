SELECT
    acs_year, geoid, string_split(label, '!!')[4] AS bracket,
    round(coalesce(sum(estimate) FILTER (NOT contains(label, 'Percent')), 0), 4) AS units,
    round(coalesce(sum(estimate) FILTER (contains(label, 'Percent')), 0), 4) AS percentage
FROM (${without_repeats}) JOIN variable_catalog USING (acs_year, variable)
WHERE table_id = 'DP04' AND contains(label, 'VALUE!!Owner-occupied units!!')
    AND NOT contains(label, 'Median')
GROUP BY ALL
