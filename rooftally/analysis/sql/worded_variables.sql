-- The catalog with each label in lower case, without colons and parenthesised parts.
SELECT
    acs_year, variable, split_part(variable, '_', 1) AS table_id,
    lower(regexp_replace(replace(label, ':', ''), '\([^)]*\)', '', 'g')) AS wording
FROM variable_catalog
