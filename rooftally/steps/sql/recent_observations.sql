SELECT *, (acs_year - 4) || '-' || acs_year AS period
FROM observations
WHERE acs_year BETWEEN 2015 AND 2019
