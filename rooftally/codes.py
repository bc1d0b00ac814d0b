"""ACS reference constants: geography levels, table IDs, variable codes and bracket labels."""

# A release is identified by the last year of its five-year period.
CURRENT_RELEASE = 2019
PERIOD_YEARS = 5

COUNTY = "county"
PLACE = "place"
TRACT = "tract"
# Area identifier for national aggregates.
NATION = "all"

# Dataset names for the detailed, subject and profile table catalogs.
DATASETS = ("acs5", "acs5/subject", "acs5/profile")

# The tables fetched for each geography level.
HOUSING_PROFILE = "DP04"
TABLES_BY_LEVEL = {
    COUNTY: ("S2503", "S1903", "S1811", "DP04", "B25001", "B25064", "B25095", "B25106"),
    PLACE: ("DP04", "B25001"),
    TRACT: ("DP04",),
}

# Commonly used variable codes.
TOTAL_UNITS = "B25001_001"
OWNERS = "DP04_0046"
RENTERS = "DP04_0047"
OWNER_SHARE = "DP04_0046P"
RENTER_SHARE = "DP04_0047P"
OWNED_HOMES = "DP04_0080"
HOMES_BY_VALUE = tuple(f"DP04_{line:04d}" for line in range(81, 89))
MEDIAN_HOME_VALUE = "DP04_0089"
MEDIAN_GROSS_RENT = "DP04_0134"

# Codes for each population's shares spending 30 to 34.9% and 35% or more of income on housing.
COST_BURDEN_SHARES = {
    "Renters": ("DP04_0141P", "DP04_0142P"),
    "Owners with a Mortgage": ("DP04_0114P", "DP04_0115P"),
    "Owners without a Mortgage": ("DP04_0123P", "DP04_0124P"),
}
COST_BURDEN_CODES = tuple(
    code for shares in COST_BURDEN_SHARES.values() for code in shares
)

# Label substrings that identify the household income and home value distributions.
INCOME_LABEL_FRAGMENT = "!!HOUSEHOLD INCOME"
VALUE_LABEL_FRAGMENT = "VALUE!!Owner-occupied units!!"

# Household income brackets in ascending order.
INCOME_BRACKETS = (
    "Less than $5,000",
    "$5,000 to $9,999",
    "$10,000 to $14,999",
    "$15,000 to $19,999",
    "$20,000 to $24,999",
    "$25,000 to $34,999",
    "$35,000 to $49,999",
    "$50,000 to $74,999",
    "$75,000 to $99,999",
    "$100,000 to $149,999",
    "$150,000 or more",
)

# Home value brackets in ascending order, and their lower bounds in dollars.
VALUE_BRACKETS = (
    "Less than $50,000",
    "$50,000 to $99,999",
    "$100,000 to $149,999",
    "$150,000 to $199,999",
    "$200,000 to $299,999",
    "$300,000 to $499,999",
    "$500,000 to $999,999",
    "$1,000,000 or more",
)
VALUE_BRACKET_LOWER_BOUNDS = (
    0,
    50_000,
    100_000,
    150_000,
    200_000,
    300_000,
    500_000,
    1_000_000,
)

# Coarser income brackets used by the cost burden table, in ascending order.
BURDEN_BRACKETS = (
    "Less than $20,000",
    "$20,000 to $34,999",
    "$35,000 to $49,999",
    "$50,000 to $74,999",
    "$75,000 or more",
)
