SELECT * FROM (${history_in_dashboard_order})
WHERE indicator IN ('income_by_tenure', 'owner_value_distribution')
