WITH counties AS (
    SELECT acs_year, geoid, map_from_entries(list(DISTINCT (variable, estimate))) AS figure
    FROM observations WHERE geo_level = 'county' GROUP BY ALL
)
SELECT
    acs_year, geoid,
    figure['B25001_001'] AS total_units,
    figure['DP04_0046P'] AS owner_share,
    figure['DP04_0089'] AS home_value,
    coalesce(figure['DP04_0134'], figure['B25064_001']) AS gross_rent,
    figure['S2503_C01_013'] AS household_income,
    figure['DP04_0141P'] + figure['DP04_0142P'] AS renter_burden,
    figure['DP04_0114P'] + figure['DP04_0115P'] AS mortgage_burden,
    if(household_income > 0, home_value / household_income, NULL) AS value_to_income,
    if(figure['S2503_C05_013'] > 0, 12 * gross_rent / figure['S2503_C05_013'], NULL)
        AS rent_to_income
FROM counties
