SELECT * FROM (${history_in_dashboard_order})
WHERE indicator NOT IN (
    'income_by_tenure', 'income_by_age', 'disability_by_poverty', 'owner_value_distribution',
    'cost_burden_by_tenure'
)
