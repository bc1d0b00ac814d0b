"""Definitions of the fourteen indicators, in the order a refresh publishes them.

Label substrings and segment positions depend on the publisher's label text, which drifts between
releases. Run the checks in ``rooftally.quality`` before publishing a new release.
"""

from rooftally import codes
from rooftally.codes import COUNTY, HOUSING_PROFILE, PLACE, TRACT
from rooftally.functions.categories import classify, if_else
from rooftally.functions.labels import age_band, segment
from rooftally.functions.text import remove_first, replace_first
from rooftally.indicators.spec import (
    BATCH_DESC,
    PERIOD_DESC,
    Dimension,
    Indicator,
    Measure,
    MergeStrategy,
    SortKey,
    Total,
)

INCOME_BY_TENURE = Indicator(
    name="income_by_tenure",
    table_id="S2503",
    levels=(COUNTY,),
    label_has=("-occupied", codes.INCOME_LABEL_FRAGMENT),
    label_lacks=("!!Median",),
    dimensions=(
        # Match both "Owner-occupied" (counts) and "Percent owner-occupied" (percentages).
        Dimension(
            "Tenure",
            lambda label: if_else(
                label.contains("wner-occ"), "Owner Occupied", "Renter Occupied"
            ),
        ),
        Dimension(
            "Median HH Income",
            lambda label: segment(label, 5),
            brackets=codes.INCOME_BRACKETS,
        ),
    ),
    measures=(
        Measure("Housing Units", percent=False),
        Measure("Percentage", percent=True),
    ),
    total=Total.LENIENT_SUM,
    order=(
        BATCH_DESC,
        SortKey("dim_1"),
        SortKey("dim_2", brackets=codes.INCOME_BRACKETS),
        SortKey("geography"),
    ),
)

INCOME_BY_AGE = Indicator(
    name="income_by_age",
    table_id="S1903",
    levels=(COUNTY,),
    label_has=("Estimate!!Median", "!!HOUSEHOLD INCOME BY AGE"),
    dimensions=(Dimension("Age", lambda label: age_band(segment(label, 4))),),
    measures=(Measure("Median HH Income"),),
    order=(BATCH_DESC,),
)

DISABILITY_BY_POVERTY = Indicator(
    name="disability_by_poverty",
    table_id="S1811",
    levels=(COUNTY,),
    label_has=("poverty level", "Disability"),
    dimensions=(
        Dimension("Poverty Status", lambda label: segment(label, 5)),
        Dimension(
            "Disability Status",
            lambda label: remove_first(segment(label, 2), "With a "),
        ),
    ),
    measures=(Measure("Percent"),),
    order=(BATCH_DESC, SortKey("dim_2", descending=True)),
)

HOUSING_BY_TENURE_TYPE = Indicator(
    name="housing_by_tenure_type",
    table_id=HOUSING_PROFILE,
    levels=(COUNTY, PLACE),
    codes=(codes.OWNER_SHARE, codes.RENTER_SHARE),
    dimensions=(
        Dimension("Type", lambda label: replace_first(segment(label, 4), "-o", " O")),
    ),
    measures=(Measure("Percent"),),
)

TOTAL_HOUSING_UNITS = Indicator(
    name="total_housing_units",
    table_id="B25001",
    levels=(COUNTY, PLACE),
    measures=(Measure("Total Units"),),
)

MEDIAN_HOME_VALUE = Indicator(
    name="median_home_value",
    table_id=HOUSING_PROFILE,
    levels=(COUNTY, PLACE),
    codes=(codes.MEDIAN_HOME_VALUE,),
    measures=(Measure("Home Value"),),
)

MEDIAN_HOME_VALUE_BY_TRACT = Indicator(
    name="median_home_value_by_tract",
    table_id=HOUSING_PROFILE,
    levels=(TRACT,),
    codes=(codes.MEDIAN_HOME_VALUE,),
    measures=(Measure("Home Value"),),
)

MEDIAN_GROSS_RENT = Indicator(
    name="median_gross_rent",
    table_id=HOUSING_PROFILE,
    levels=(COUNTY, PLACE),
    codes=(codes.MEDIAN_GROSS_RENT,),
    measures=(Measure("Gross Rent"),),
)

MEDIAN_GROSS_RENT_BY_TRACT = Indicator(
    name="median_gross_rent_by_tract",
    table_id=HOUSING_PROFILE,
    levels=(TRACT,),
    codes=(codes.MEDIAN_GROSS_RENT,),
    measures=(Measure("Gross Rent"),),
)

OWNER_VALUE_DISTRIBUTION = Indicator(
    name="owner_value_distribution",
    table_id=HOUSING_PROFILE,
    levels=(COUNTY, PLACE),
    label_has=(codes.VALUE_LABEL_FRAGMENT,),
    label_lacks=("Median",),
    period_header="Years",
    dimensions=(
        Dimension(
            "Value", lambda label: segment(label, 4), brackets=codes.VALUE_BRACKETS
        ),
    ),
    measures=(
        Measure("Distribution", percent=True),
        Measure("Estimated # units", percent=False),
    ),
    total=Total.LENIENT_SUM,
    order=(
        PERIOD_DESC,
        SortKey("geography"),
        SortKey("dim_1", brackets=codes.VALUE_BRACKETS),
        BATCH_DESC,
    ),
)

RENTER_BURDEN_BY_INCOME = Indicator(
    name="renter_burden_by_income",
    table_id="B25106",
    levels=(COUNTY,),
    label_has=("!!30 percent", "Renter"),
    dimensions=(
        Dimension(
            "Income Bracket",
            lambda label: remove_first(segment(label, 4), ":"),
            brackets=codes.BURDEN_BRACKETS,
        ),
    ),
    measures=(Measure("Estimate"),),
)

COST_BURDEN_BY_TENURE = Indicator(
    name="cost_burden_by_tenure",
    table_id=HOUSING_PROFILE,
    levels=(COUNTY,),
    codes=codes.COST_BURDEN_CODES,
    dimensions=(
        Dimension(
            "Population",
            lambda code: classify(code, codes.COST_BURDEN_SHARES),
            source="variable",
        ),
    ),
    measures=(Measure("Percentage"),),
    total=Total.STRICT_SUM,
    merge=MergeStrategy.KEEP_LARGEST,
    order=(PERIOD_DESC, SortKey("measure_1", descending=True), BATCH_DESC),
)

UNITS_BY_DECADE_BUILT = Indicator(
    name="units_by_decade_built",
    table_id=HOUSING_PROFILE,
    levels=(COUNTY,),
    label_has=("units!!Built",),
    label_lacks=("Percent",),
    dimensions=(
        Dimension("Decade", lambda label: remove_first(segment(label, 4), "Built ")),
    ),
    measures=(Measure("Units"),),
)

UNITS_BY_MOVE_IN_PERIOD = Indicator(
    name="units_by_move_in_period",
    table_id=HOUSING_PROFILE,
    levels=(COUNTY,),
    label_has=("!!Moved in",),
    label_lacks=("Percent",),
    dimensions=(
        Dimension(
            "Decade Moved In",
            lambda label: remove_first(segment(label, 4), "Moved in "),
        ),
    ),
    measures=(Measure("Units"),),
)

INDICATORS = (
    INCOME_BY_TENURE,
    INCOME_BY_AGE,
    DISABILITY_BY_POVERTY,
    HOUSING_BY_TENURE_TYPE,
    TOTAL_HOUSING_UNITS,
    MEDIAN_HOME_VALUE,
    MEDIAN_HOME_VALUE_BY_TRACT,
    MEDIAN_GROSS_RENT,
    MEDIAN_GROSS_RENT_BY_TRACT,
    OWNER_VALUE_DISTRIBUTION,
    RENTER_BURDEN_BY_INCOME,
    COST_BURDEN_BY_TENURE,
    UNITS_BY_DECADE_BUILT,
    UNITS_BY_MOVE_IN_PERIOD,
)

MAP_INDICATORS = tuple(indicator for indicator in INDICATORS if indicator.is_map)
INDICATORS_BY_NAME = {indicator.name: indicator for indicator in INDICATORS}
