-- The rows derived from `source` merged with those in `kept_history`, within each `scope`.
WITH stacked AS (
    SELECT * FROM (${derived_rows})
    UNION
    SELECT * FROM kept_history
)
SELECT * FROM stacked
QUALIFY indicator <> 'cost_burden_by_tenure' OR 1 = row_number() OVER (
    PARTITION BY scope, indicator, geography, period, dim_1 ORDER BY measure_1 DESC NULLS LAST
)
