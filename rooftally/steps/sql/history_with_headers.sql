SELECT
    geography AS "Geography", period AS "Years", dim_1 AS "Value",
    measure_1 AS "Distribution", measure_2 AS "Estimated # units"
FROM indicator_history
WHERE indicator = 'owner_value_distribution'
