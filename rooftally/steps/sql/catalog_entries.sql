SELECT acs_year, dataset, variable, label, concept FROM variable_catalog
WHERE acs_year = 2019 AND dataset IN ('acs5', 'acs5/subject', 'acs5/profile')
