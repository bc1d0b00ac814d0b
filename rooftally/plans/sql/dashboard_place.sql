-- A number that rises along each indicator's history in the order that its dashboard shows.
CASE indicator
    WHEN 'income_by_tenure' THEN row_number() OVER (
        ORDER BY batch DESC, dim_1, list_position(${income_brackets}, dim_2), geography, row_id
    )
    WHEN 'income_by_age' THEN row_number() OVER (ORDER BY batch DESC, row_id)
    WHEN 'disability_by_poverty' THEN row_number() OVER (ORDER BY batch DESC, dim_2 DESC, row_id)
    WHEN 'owner_value_distribution' THEN row_number() OVER (
        ORDER BY period DESC, geography, list_position(${value_brackets}, dim_1), batch DESC, row_id
    )
    WHEN 'cost_burden_by_tenure' THEN row_number() OVER (
        ORDER BY period DESC, measure_1 DESC, batch DESC, row_id
    )
    ELSE row_number() OVER (ORDER BY period DESC, batch DESC, row_id)
END
