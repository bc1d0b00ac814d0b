-- The history of the fourteen indicators in the common layout.
SELECT * EXCLUDE (row_id, batch) FROM (${used_history})
