SELECT
    geography AS "Geography", period AS "Year", dim_1 AS "Tenure", dim_2 AS "Median HH Income",
    count(*) AS "Rows"
FROM indicator_history
WHERE indicator = 'income_by_tenure'
GROUP BY 1, 2, 3, 4
