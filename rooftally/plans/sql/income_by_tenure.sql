SELECT
    geography, period AS year, dim_1 AS tenure, dim_2 AS median_hh_income,
    measure_1 AS housing_units, measure_2 AS percentage
FROM (${refresh_all})
WHERE indicator = 'income_by_tenure'
