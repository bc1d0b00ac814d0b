SELECT geography, period AS year, dim_1 AS decade_moved_in, measure_1 AS units
FROM (${refresh_all})
WHERE indicator = 'units_by_move_in_period'
