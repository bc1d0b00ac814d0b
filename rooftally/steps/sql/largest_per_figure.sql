SELECT * FROM indicator_history
QUALIFY 1 = row_number() OVER (
    PARTITION BY indicator, geoid, geography, period, dim_1, dim_2
    ORDER BY measure_1 DESC NULLS LAST, batch DESC, row_id
)
