-- Each listed code with the label of the first set that holds it.
SELECT variable, first(label ORDER BY set_id) AS label
FROM (SELECT set_id, label, unnest(variables) AS variable FROM code_sets)
WHERE variable IS NOT NULL
GROUP BY variable
