SELECT * FROM (${refresh_all}) WHERE indicator <> 'cost_burden_by_tenure'
