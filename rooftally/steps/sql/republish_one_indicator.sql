SELECT * FROM (${refresh_all}) WHERE indicator = 'income_by_tenure'
UNION ALL
SELECT * FROM (${stored_rows}) WHERE indicator <> 'income_by_tenure'
