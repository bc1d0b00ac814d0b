SELECT acs_year, geoid, if(count(estimate) = count(*), round(sum(estimate), 4), NULL) AS owned_homes
FROM (${without_repeats})
WHERE regexp_full_match(variable, 'DP04_008[1-8]')
GROUP BY ALL
