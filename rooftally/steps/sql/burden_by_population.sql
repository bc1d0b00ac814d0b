SELECT
    geoid, (acs_year - 4) || '-' || acs_year AS period, population,
    if(count(estimate) = count(*), round(sum(estimate), 4), NULL) AS percentage
FROM (${without_repeats}) JOIN (${burden_codes}) USING (variable)
GROUP BY ALL
