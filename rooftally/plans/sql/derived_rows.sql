-- The fourteen indicators' new rows from `source`, for each value of its column `scope`.
WITH shown AS (
${shown_observations}
),
counties AS (SELECT * FROM shown WHERE geo_level = 'county'),
counties_and_places AS (SELECT * FROM shown WHERE geo_level IN ('county', 'place')),
tracts AS (SELECT * FROM shown WHERE geo_level = 'tract'),
income_sums AS (
    SELECT
        scope, county_name, period,
        if(contains(label, 'wner-occ'), 'Owner Occupied', 'Renter Occupied') AS tenure,
        path[5] AS bracket,
        round(coalesce(sum(estimate) FILTER (NOT contains(label, 'Percent')), 0), 4) AS units,
        round(coalesce(sum(estimate) FILTER (contains(label, 'Percent')), 0), 4) AS shares
    FROM counties
    WHERE table_id = 'S2503' AND contains(label, '-occupied')
        AND contains(label, '!!HOUSEHOLD INCOME') AND NOT contains(label, '!!Median')
    GROUP BY ALL
),
value_sums AS (
    SELECT
        scope, short_name, period, path[4] AS bracket,
        round(coalesce(sum(estimate) FILTER (contains(label, 'Percent')), 0), 4) AS shares,
        round(coalesce(sum(estimate) FILTER (NOT contains(label, 'Percent')), 0), 4) AS units
    FROM counties_and_places
    WHERE table_id = 'DP04' AND contains(label, 'VALUE!!Owner-occupied units!!')
        AND NOT contains(label, 'Median')
    GROUP BY ALL
),
burden_sums AS (
    SELECT
        scope, county_name, period, population,
        if(count(estimate) = count(*), round(sum(estimate), 4), NULL) AS shares
    FROM counties JOIN (${burden_codes}) USING (variable)
    GROUP BY ALL
)
SELECT
    scope, 'income_by_tenure' AS indicator, NULL::VARCHAR AS geoid, county_name AS geography,
    period, tenure AS dim_1, if(list_contains(${income_brackets}, bracket), bracket, NULL) AS dim_2,
    units AS measure_1, shares AS measure_2
FROM income_sums
UNION ALL
SELECT
    scope, 'income_by_age', NULL, county_name, period,
    regexp_replace(regexp_replace(path[4], ' to ', '-'), ' years', ''), NULL, estimate, NULL
FROM counties
WHERE table_id = 'S1903' AND contains(label, 'Estimate!!Median')
    AND contains(label, '!!HOUSEHOLD INCOME BY AGE')
UNION ALL
SELECT
    scope, 'disability_by_poverty', NULL, county_name, period,
    path[5], regexp_replace(path[2], 'With a ', ''), estimate, NULL
FROM counties
WHERE table_id = 'S1811' AND contains(label, 'poverty level') AND contains(label, 'Disability')
UNION ALL
SELECT
    scope, 'housing_by_tenure_type', NULL, short_name, period,
    regexp_replace(path[4], '-o', ' O'), NULL, estimate, NULL
FROM counties_and_places WHERE variable IN ('DP04_0046P', 'DP04_0047P')
UNION ALL
SELECT scope, 'total_housing_units', NULL, short_name, period, NULL, NULL, estimate, NULL
FROM counties_and_places WHERE table_id = 'B25001'
UNION ALL
SELECT scope, 'median_home_value', NULL, short_name, period, NULL, NULL, estimate, NULL
FROM counties_and_places WHERE variable = 'DP04_0089'
UNION ALL
SELECT scope, 'median_home_value_by_tract', geoid, tract_name, period, NULL, NULL, estimate, NULL
FROM tracts WHERE variable = 'DP04_0089'
UNION ALL
SELECT scope, 'median_gross_rent', NULL, short_name, period, NULL, NULL, estimate, NULL
FROM counties_and_places WHERE variable = 'DP04_0134'
UNION ALL
SELECT scope, 'median_gross_rent_by_tract', geoid, tract_name, period, NULL, NULL, estimate, NULL
FROM tracts WHERE variable = 'DP04_0134'
UNION ALL
SELECT
    scope, 'owner_value_distribution', NULL, short_name, period,
    if(list_contains(${value_brackets}, bracket), bracket, NULL), NULL, shares, units
FROM value_sums
UNION ALL
SELECT
    scope, 'renter_burden_by_income', NULL, county_name, period,
    list_intersect(${burden_brackets}, [regexp_replace(path[4], ':', '')])[1], NULL, estimate, NULL
FROM counties
WHERE table_id = 'B25106' AND contains(label, '!!30 percent') AND contains(label, 'Renter')
UNION ALL
SELECT scope, 'cost_burden_by_tenure', NULL, county_name, period, population, NULL, shares, NULL
FROM burden_sums
UNION ALL
SELECT
    scope, 'units_by_decade_built', NULL, county_name, period,
    regexp_replace(path[4], 'Built ', ''), NULL, estimate, NULL
FROM counties
WHERE table_id = 'DP04' AND contains(label, 'units!!Built') AND NOT contains(label, 'Percent')
UNION ALL
SELECT
    scope, 'units_by_move_in_period', NULL, county_name, period,
    regexp_replace(path[4], 'Moved in ', ''), NULL, estimate, NULL
FROM counties
WHERE table_id = 'DP04' AND contains(label, '!!Moved in') AND NOT contains(label, 'Percent')
