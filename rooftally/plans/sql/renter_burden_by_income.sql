SELECT geography, period AS year, dim_1 AS income_bracket, measure_1 AS estimate
FROM (${refresh_all})
WHERE indicator = 'renter_burden_by_income'
