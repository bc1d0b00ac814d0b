SELECT population AS label, acs_year, variable, count(*) AS matched_rows
FROM observations JOIN (${burden_codes}) USING (variable)
GROUP BY ALL
