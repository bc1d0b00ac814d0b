-- The variables that make up each population's cost-burdened share.
SELECT population, unnest(codes) AS variable
FROM (VALUES
    ('Renters', ['DP04_0141P', 'DP04_0142P']),
    ('Owners with a Mortgage', ['DP04_0114P', 'DP04_0115P']),
    ('Owners without a Mortgage', ['DP04_0123P', 'DP04_0124P'])
) AS sets (population, codes)
