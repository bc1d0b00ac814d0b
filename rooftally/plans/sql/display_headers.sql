-- Each indicator's turn in a refresh, and its header for each column of the common layout.
SELECT * FROM (VALUES
    (1, 'income_by_tenure', NULL, 'Geography', 'Year', 'Tenure', 'Median HH Income',
        'Housing Units', 'Percentage'),
    (2, 'income_by_age', NULL, 'Geography', 'Year', 'Age', NULL, 'Median HH Income', NULL),
    (3, 'disability_by_poverty', NULL, 'Geography', 'Year', 'Poverty Status', 'Disability Status',
        'Percent', NULL),
    (4, 'housing_by_tenure_type', NULL, 'Geography', 'Year', 'Type', NULL, 'Percent', NULL),
    (5, 'total_housing_units', NULL, 'Geography', 'Year', NULL, NULL, 'Total Units', NULL),
    (6, 'median_home_value', NULL, 'Geography', 'Year', NULL, NULL, 'Home Value', NULL),
    (7, 'median_home_value_by_tract', 'GEOID', 'Tract', 'Year', NULL, NULL, 'Home Value', NULL),
    (8, 'median_gross_rent', NULL, 'Geography', 'Year', NULL, NULL, 'Gross Rent', NULL),
    (9, 'median_gross_rent_by_tract', 'GEOID', 'Tract', 'Year', NULL, NULL, 'Gross Rent', NULL),
    (10, 'owner_value_distribution', NULL, 'Geography', 'Years', 'Value', NULL,
        'Distribution', 'Estimated # units'),
    (11, 'renter_burden_by_income', NULL, 'Geography', 'Year', 'Income Bracket', NULL,
        'Estimate', NULL),
    (12, 'cost_burden_by_tenure', NULL, 'Geography', 'Year', 'Population', NULL,
        'Percentage', NULL),
    (13, 'units_by_decade_built', NULL, 'Geography', 'Year', 'Decade', NULL, 'Units', NULL),
    (14, 'units_by_move_in_period', NULL, 'Geography', 'Year', 'Decade Moved In', NULL,
        'Units', NULL)
) AS headers (turn, indicator, geoid, geography, period, dim_1, dim_2, measure_1, measure_2)
