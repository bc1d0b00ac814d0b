SELECT geography, period AS year, measure_1 AS gross_rent
FROM (${refresh_all})
WHERE indicator = 'median_gross_rent'
