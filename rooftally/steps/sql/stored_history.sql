SELECT * FROM (${used_history})
