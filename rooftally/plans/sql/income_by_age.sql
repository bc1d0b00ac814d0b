SELECT geography, period AS year, dim_1 AS age, measure_1 AS median_hh_income
FROM (${refresh_all})
WHERE indicator = 'income_by_age'
