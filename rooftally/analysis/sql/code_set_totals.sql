SELECT
    acs_year, geoid, label,
    count(*) AS members,
    round(coalesce(sum(estimate), 0), 4) AS total,
    if(count(estimate) = count(*), total, NULL) AS strict_total
FROM (SELECT DISTINCT * FROM observations) JOIN (${code_classes}) USING (variable)
GROUP BY acs_year, geoid, label
