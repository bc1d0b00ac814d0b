SELECT acs_year, geoid, round(sum(coalesce(estimate, 0)), 4) AS owned_homes
FROM (${without_repeats})
WHERE regexp_full_match(variable, 'DP04_008[1-8]')
GROUP BY ALL
