"""Test jobs on small synthetic datasets against manually calculated results."""

import pytest

from rooftally.indicators.definitions import TOTAL_HOUSING_UNITS
from rooftally.registry import discover_jobs
from tests.builders import (
    timestamp_at,
    county,
    make_catalog_entry,
    make_extract_file,
    history,
    collect_tuples,
    make_tables,
    place,
    make_sheet_tab,
    tract,
)

OAK_COUNTY = {"state_fips": "01", "county_fips": "001"}
ASH_COUNTY = {"county_fips": "003", "geoid": "01003", "geo_name": "Ash County, Abalia"}
OWNER_OCCUPIED_LABEL = "VALUE!!Owner-occupied units"


@pytest.fixture
def check(spark, tmp_path):
    """Run a job on the given tables and compare the selected columns, ignoring row order."""

    def assert_job_output(job_name, columns, expected, **tables):
        result_df = discover_jobs()[job_name](
            spark, make_tables(spark, tmp_path, **tables).folder
        )
        assert normalize_rows(
            collect_tuples(result_df.select(columns.split()))
        ) == normalize_rows(expected)

    def normalize_rows(rows):
        return sorted(
            ([round_numeric(value) for value in row] for row in rows), key=repr
        )

    def round_numeric(value):
        return round(value + 0.0, 6) if type(value) in (int, float) else value

    return assert_job_output


def make_labelled_estimates(table_id, estimates):
    """Build Oak County observations and catalog entries from a label-to-estimate mapping.

    Each observation appears twice. A None label gets no catalog entry.
    """
    labels_by_code = {f"{table_id}_{n}": label for n, label in enumerate(estimates)}
    return {
        "observations": [
            county(code, estimates[label]) for code, label in labels_by_code.items()
        ]
        * 2,
        "variable_catalog": [
            make_catalog_entry(code, label)
            for code, label in labels_by_code.items()
            if label
        ],
    }


def test_income_by_age(check):
    age_label = "!!HOUSEHOLD INCOME BY AGE OF HOUSEHOLDER"
    estimates = {
        f"Estimate!!Median{age_label}!!25 to 44 years": 61_000,
        f"Estimate!!Median{age_label}!!65 years and over": None,
        f"Estimate!!Median{age_label}": 50_000,
        f"Estimate!!Number{age_label}!!25 to 44 years": 900,
        None: 1,
    }
    check(
        "income_by_age",
        "age median_hh_income",
        [("25-44", 61_000), ("25-44", 60_000), ("65 and over", None), (None, 50_000)],
        indicator_history=history(
            "income_by_age",
            {"dim_1": "25-44", "measure_1": 60_000},
            {"dim_1": "65 and over"},
        ),
        **make_labelled_estimates("S1903", estimates),
    )


def test_renter_burden_by_income(check):
    estimates = {
        "Estimate!!Total:!!Renter homes:!!Less than $20,000:!!30 percent or more": 70,
        "Estimate!!Total:!!Renter homes:!!$75,000 or more!!30 percent or more": None,
        "Estimate!!Total:!!Renter homes:!!No income:!!30 percent or more": 5,
        "Estimate!!Total:!!Renter homes:!!Less than $20,000:!!20 to 30 percent": 9,
        "Estimate!!Total:!!Owner homes:!!Less than $20,000:!!30 percent or more": 8,
    }
    expected = [("Less than $20,000", 70), ("$75,000 or more", None), (None, 5)]
    tables = make_labelled_estimates("B25106", estimates)
    check("renter_burden_by_income", "income_bracket estimate", expected, **tables)


def test_units_by_decade_built(check):
    tables = make_labelled_estimates(
        "DP04",
        {
            "Estimate!!AGE!!All units!!Built 1990 to 1999": 12,
            "Estimate!!AGE!!All units!!Built or Built anew": None,
            "Estimate!!All units!!Built lately": 3,
            "Percent!!AGE!!All units!!Built 1990 to 1999": 40,
        },
    )
    tables["observations"] += [
        place("Elm city", "DP04_0", 4),
        county("DP04_0", 7, acs_year=2018),
    ]
    decades = [("1990 to 1999", 12), ("or Built anew", None), (None, 3)]
    expected = [("Oak County, AB", "2015-2019", *decade) for decade in decades]
    check("units_by_decade_built", "*", expected, **tables)


def test_units_by_move_in_period(check):
    tables = make_labelled_estimates(
        "DP04",
        {
            "Estimate!!STAY!!Homes!!Moved in 2017 or later": 6,
            "Estimate!!STAY!!Homes!!moved in 2015 to 2016": 2,
            "Percent!!STAY!!Homes!!Moved in 2017 or later": 75,
        },
    )
    tables["observations"].append(county("DP04_0", 1, **ASH_COUNTY, state_fips="02"))
    expected = [
        ("Oak County, AB", "2017 or later", 6),
        ("Ash County, Abalia", "2017 or later", 1),
    ]
    check(
        "units_by_move_in_period", "geography decade_moved_in units", expected, **tables
    )


def test_multi_vintage_extract(check):
    rows = [
        county("S1811_1", year % 10, acs_year=year) for year in (2014, 2015, 2015, 2020)
    ]
    rows += [county("DP04_1", None), county("B25001_001", 1), tract(1, "DP04_1", 1)]
    expected = [("2011-2015", "S1811_1", 5), ("2015-2019", "DP04_1", None)]
    check(
        "multi_vintage_extract", "period variable estimate", expected, observations=rows
    )


def test_history_resolve_revisions(check):
    rows = history(
        "total_housing_units",
        {"measure_1": 53.1},
        {"measure_1": 53.099999999999994, "batch": 2},
        {"measure_1": None, "batch": 3},
        {"measure_1": 53.1, "batch": 3},
        {"geography": "Oak County, AB "},
    )
    columns = "measure_1 copies versions newest_row_id largest_row_id"
    expected = [(None, 4, 2, 3, 4), (None, 1, 1, 5, 5)]
    check("history_resolve_revisions", columns, expected, indicator_history=rows)


def test_variable_profile(check):
    values = [(10, 5), (10, 5.1), (0, 9), (None, 1)]
    rows = [
        tract(n, "A_1", estimate, moe=moe) for n, (estimate, moe) in enumerate(values)
    ]
    check(
        "variable_profile",
        "*",
        [
            (2019, "A_1", "ok", 5, 4, 1, 1, 0, 10),
            (2019, "A_2", "unlabelled", 1, 1, 1, 0, None, None),
            (2018, "A_1", "unfetched", 0, 0, 0, 0, None, None),
        ],
        observations=[*rows, rows[1], county("A_2", None)],
        variable_catalog=[
            make_catalog_entry("A_1", "Homes"),
            make_catalog_entry("A_1", "Homes", 2018),
        ],
    )


def test_label_drift(check):
    old_labels = {
        "A_1": "Total",
        "A_2": "Rent",
        "A_3": "Rent",
        "A_4": "Same",
        "B_1": "Value",
    }
    new_labels = {
        "A_1": "Total:",
        "A_2": "Value",
        "A_4": "Same",
        "A_5": "Rent",
        "B_1": "Value",
    }
    catalog = [make_catalog_entry(*item, 2018) for item in old_labels.items()] + [
        make_catalog_entry(*item) for item in new_labels.items()
    ]
    check(
        "label_drift",
        "*",
        [
            (2019, "A_1", "relabelled", "Total", "Total:", None, 2),
            (2019, "A_2", "relabelled", "Rent", "Value", None, 0),
            (2019, "A_3", "removed", "Rent", None, None, 0),
            (2019, "A_5", "added", None, "Rent", "A_2", 0),
        ],
        variable_catalog=[*catalog, make_catalog_entry("A_9", "No year before", 2016)],
        observations=[
            county("A_1", 1),
            tract(1, "A_1", 1),
            county("A_3", 1, acs_year=2018),
        ]
        * 2,
    )


def test_indicator_selection_check(check):
    shares = [
        county("DP04_0046P", 60),
        county("DP04_0047P", None),
        place("Elm", "DP04_0046P", 5),
    ]
    check(
        "indicator_selection_check",
        "selected_rows variables geographies null_estimates null_dimensions passed",
        [(3, 2, 2, 1, 1, False), (1, 1, 1, 0, 0, True), *[(0, 0, 0, 0, 0, False)] * 12],
        observations=[
            *shares,
            *shares,
            county("B25001_001", 9),
            tract(1, "B25001_001", 9),
        ],
        variable_catalog=[
            make_catalog_entry("DP04_0046P", "Percent!!TENURE!!Homes!!Owner-occupied")
        ],
    )


def test_distribution_sum_check(check):
    shares = [(60.1, 38.9), (60, 41), (60, 38.9), (60, 41.1), (None, None)]
    rows = [
        tract(n, f"DP04_{bracket}P", share)
        for n, pair in enumerate(shares)
        for bracket, share in enumerate(pair)
    ]
    labels = ["Less than $50,000", "Not a listed bracket", "Median (dollars)"]
    check(
        "distribution_sum_check",
        "distribution brackets null_brackets total",
        [
            (f"Percent!!{OWNER_OCCUPIED_LABEL}", 2, *metrics)
            for metrics in [(0, 98.9), (0, 101.1), (2, 0)]
        ],
        observations=[*rows, *rows, tract(0, "DP04_2P", 500)],
        variable_catalog=[
            make_catalog_entry(
                f"DP04_{bracket}P", f"Percent!!{OWNER_OCCUPIED_LABEL}!!{label}"
            )
            for bracket, label in enumerate(labels)
        ],
    )


def test_tract_county_reconciliation(check):
    cases = [(None, [4]), (9, []), (9.5, [4, 5, None]), (9.6, [4, 5]), (9, [None])]
    rows = [
        county(f"DP04_{i}", county_total) for i, (county_total, _) in enumerate(cases)
    ]
    for i, (_, tract_estimates) in enumerate(cases):
        rows += [
            tract(n, f"DP04_{i}", estimate)
            for n, estimate in enumerate(tract_estimates)
        ]
    check(
        "tract_county_reconciliation",
        "tracts null_tracts tract_sum difference status",
        [
            (1, 0, 4, None, "no_county"),
            (0, 0, 0, 9, "no_tracts"),
            (3, 1, 9, 0.5, "ok"),
            (2, 0, 9, 0.6, "mismatch"),
            (1, 1, 0, 9, "incomplete"),
        ],
        observations=[*rows, *rows, county("DP04_9", 1)],
        variable_catalog=[
            *(make_catalog_entry(f"DP04_{i}", "Estimate!!Homes") for i in range(5)),
            make_catalog_entry("DP04_9", "Estimate!!Median rent"),
        ],
    )


def test_estimate_jump_outliers(check):
    # Log2 ratios of -1, 0, 0, 1, 1 and 10 have median 0.5 and median absolute deviation 0.5.
    current_estimates = {"A_1": [4, 8, 8, 16, 16, 8192, 0, None], "A_2": [8, 8, 8, 800]}
    rows = [
        tract(n, code, value)
        for code in current_estimates
        for n, value in enumerate(current_estimates[code])
    ]
    rows += [row | {"acs_year": 2018, "estimate": 8} for row in rows]
    expected = [("A_1", 8, 8192, 9.5 / (1.4826 * 0.5))]
    columns = "variable previous estimate score"
    check("estimate_jump_outliers", columns, expected, observations=rows * 2)


def test_label_observations(check):
    check(
        "label_observations",
        "acs_year variable segment_2 segment_4 segment_5 is_percent differs_from_2019",
        [
            (2019, "A_1", "b", "", None, True, False),
            (2018, "A_1", "b", "d", "e", False, True),
            (2018, "A_2", None, None, None, False, True),
            (2019, "A_2", None, None, None, None, None),
        ],
        observations=[
            county(code, 1, acs_year=year)
            for code in ("A_1", "A_2")
            for year in (2018, 2019, 2019)
        ],
        variable_catalog=[
            make_catalog_entry("A_1", "Percent!!b!!c!!"),
            make_catalog_entry("A_1", "percent!!b!!c!!d!!e", 2018),
            make_catalog_entry("A_2", "Total", 2018),
        ],
    )


def test_fold_count_percent(check):
    rows = [
        county("DP04_1", 8, moe=2),
        county("DP04_1P", 40, moe=3),
        county("DP04_2", 5),
    ]
    rows += [
        county("DP04_3", None, moe=1),
        county("DP04_3P", 0),
        county("B25001_001", 1),
    ]
    check(
        "fold_count_percent",
        "line units percentage units_moe percentage_moe complete",
        [
            ("DP04_1", 8, 40, 2, 3, True),
            ("DP04_2", 5, 0, None, None, False),
            ("DP04_3", 0, 0, 1, None, False),
        ],
        observations=rows * 2,
    )


def test_code_set_totals(check):
    code_sets = [
        ("x", ["A_1", "A_1", None]),
        ("y", ["A_1", "A_3", "A_4"]),
        ("x", ["A_2"]),
        ("z", None),
    ]
    estimates = {"A_1": 5.3, "A_2": 38.4, "A_3": None, "A_4": 2, "a_1": 100}
    check(
        "code_set_totals",
        "label members total strict_total",
        [("x", 2, 43.7, 43.7), ("y", 2, 2, None)],
        code_sets=[
            {"set_id": n, "label": code_set[0], "variables": code_set[1]}
            for n, code_set in enumerate(code_sets)
        ],
        observations=[county(*item) for item in estimates.items()] * 2,
    )


def test_geography_labels(check):
    rows = [place(name, "A_1", 1) for name in ("Elm city", "Elm town", "Ash township")]
    rows += [place("Elm city", "A_1", 1, acs_year=2015), tract(7, "A_1", 1)]
    rows += [county("A_1", 1, geo_name="Abalia County, Abalia")]
    rows += [place("Yew city", "A_1", 1, state_fips="02")]
    check(
        "geography_labels",
        "first_year label safe_label shared_by",
        [
            (2015, "Elm, AB", "Elm, AB", 2),
            (2019, "Elm, AB", "Elm, AB", 2),
            (2019, "Ashship, AB", "Ash township, AB", 1),
            (2019, "Census Tract 7", "Census Tract 7", None),
            (2019, "AB County, Abalia", "Abalia County, AB", 1),
            (2019, "Yew, Abalia", "Yew city, Abalia", 1),
        ],
        observations=rows,
    )


def test_bracket_cumulative_shares(check):
    units = {"Other": 2, "$100,000 to $149,999": 3, "$50,000 to $99,999": None}
    units |= {"Less than $50,000": 5, "Median (dollars)": 9}
    tables = make_labelled_estimates(
        "DP04",
        {
            f"Estimate!!{OWNER_OCCUPIED_LABEL}!!{bracket}": n
            for bracket, n in units.items()
        },
    )
    tables["observations"].append(tract(1, "DP04_3", 0))
    expected = [
        (1, "Less than $50,000", 5, 50),
        (2, "$50,000 to $99,999", 0, 50),
        (3, "$100,000 to $149,999", 3, 80),
        (4, None, 2, 100),
        (1, "Less than $50,000", 0, None),
    ]
    columns = "position bracket units cumulative_share"
    check("bracket_cumulative_shares", columns, expected, **tables)


def test_indicator_trends(check):
    rows = history(
        "total_housing_units",
        {"period": "2009-2013", "measure_1": 40},
        {"period": "2012-2016", "measure_1": 1},
        {"period": "2012-2016", "measure_1": 70, "batch": 2},
        {"period": "2012-2016", "measure_1": 2, "batch": 2},
        {"period": "2012-2016", "measure_1": None, "batch": 3},
        {"period": "2013–2017", "measure_1": 3},
        {"geography": None, "measure_1": 0},
    )
    expected = [
        (2013, 40, None, None, 100),
        (2016, 70, 2013, 10, 175),
        (2019, 0, None, None, None),
    ]
    columns = "release value previous_release yearly_change index_value"
    check("indicator_trends", columns, expected, indicator_history=rows)


def test_county_housing_profile(check):
    oak_estimates = {
        "DP04_0089": 150_000,
        "S2503_C01_013": 50_000,
        "S2503_C05_013": 24_000,
    }
    oak_estimates |= {
        "DP04_0134": None,
        "B25064_001": 800,
        "DP04_0141P": 5,
        "DP04_0142P": 38,
    }
    ash_estimates = {
        "DP04_0089": 1,
        "S2503_C01_013": 0,
        "DP04_0134": 7,
        "B25064_001": 8,
        "DP04_0114P": 4,
    }
    check(
        "county_housing_profile",
        "geoid gross_rent renter_burden mortgage_burden value_to_income rent_to_income",
        [("01001", 800, 43, None, 3, 0.4), ("01003", 7, None, None, None, None)],
        observations=[
            *[county(*item) for item in oak_estimates.items()] * 2,
            *(county(*item, **ASH_COUNTY) for item in ash_estimates.items()),
            tract(1, "DP04_0089", 5),
        ],
    )


def test_release_change_significance(check):
    new_values = [(15, 4), (4.9, 4), (20, None), (None, 4)]
    rows = [
        tract(n, "A_2", estimate, moe=moe)
        for n, (estimate, moe) in enumerate(new_values)
    ]
    rows += [tract(n, "A_1", 10, moe=3, acs_year=2014) for n in range(4)]
    rows += [tract(0, "A_3", 1), tract(0, "A_3", 2, acs_year=2014)]
    old_labels = {"A_1": "Rent (2014 dollars)", "A_3": "Twin", "A_4": "twin:"}
    check(
        "release_change_significance",
        "old_variable change change_moe significant",
        [("A_1", 5, 5, False), ("A_1", -5.1, 5, True), ("A_1", 10, None, None)],
        observations=rows * 2,
        variable_catalog=[
            *(make_catalog_entry(*item, 2014) for item in old_labels.items()),
            make_catalog_entry("A_2", "RENT (2019 dollars):"),
            make_catalog_entry("A_3", "Twin"),
        ],
    )


def test_tract_map_classes(check):
    rows = [
        tract(n, "DP04_0089", value) for n, value in enumerate([10, 20, 20, 40, None])
    ]
    rows += [tract(1, "DP04_0089", 5, "003")]
    rows += [county("DP04_0089", 20), county("DP04_0089", 0, **ASH_COUNTY)]
    expected_oak = [
        (10, 1, 2, 0.5),
        (20, 2, 3, 1),
        (20, 2, 3, 1),
        (40, 4, 5, 2),
        (None,) * 4,
    ]
    check(
        "tract_map_classes",
        "estimate county_class national_class county_ratio",
        [*expected_oak, (5, 1, 1, None)],
        observations=rows * 2,
    )


def test_state_national_rollup(check):
    values = [
        ("01", 10, 3),
        ("01", 20, 4),
        ("01", None, None),
        ("02", 5, None),
        ("04", None, 1),
    ]
    rows = [
        county("B25001_001", estimate, moe=moe, state_fips=state, geoid=f"{state}00{n}")
        for n, (state, estimate, moe) in enumerate(values)
    ]
    expected_states = [
        ("01", 3, 1, 30, 5),
        ("02", 1, 0, 5, None),
        ("04", 1, 1, 0, None),
    ]
    check(
        "state_national_rollup",
        "area counties missing total total_moe",
        [*expected_states, ("all", 5, 2, 35, None)],
        observations=[
            *rows,
            *rows,
            place("Elm city", "B25001_001", 9),
            county("DP04_0089", 9),
        ],
    )


def test_dashboard_rest_of_county(check):
    rows = [county("B25001_001", 10), county("DP04_0046", 0), county("DP04_0047", 8)]
    rows += [place("Elm city", "B25001_001", 7), place("Elm town", "B25001_001", 5)]
    rows += [
        place("elm village", "B25001_001", 1),
        place("Elm city", "DP04_0047", None),
    ]
    check(
        "dashboard_rest_of_county",
        "county_total places places_total rest places_share",
        [(10, 2, 12, -2, 120), (0, 0, 0, 0, None), (8, 1, None, None, None)],
        observations=rows * 2,
        dashboards=[
            {
                "dashboard_id": 1,
                **OAK_COUNTY,
                "place_prefixes": ["Elm", "Elm c", "", None],
            }
        ],
    )


def test_pooled_median_home_value(check):
    rows = [
        tract(1, "DP04_0081", 10),
        tract(2, "DP04_0083", 10),
        tract(2, "DP04_0082", 0),
    ]
    rows += [tract(1, "DP04_0088", 8, "003"), tract(1, "DP04_0081", -4, "003")]
    # The median of 28 homes is at rank 14: the 4th of 10 in the $100,000 to $150,000 bracket.
    check(
        "pooled_median_home_value",
        "area_level area homes median_value",
        [
            ("county", "01001", 20, 50_000),
            ("county", "01003", 8, 1_000_000),
            ("state", "01", 28, 120_000),
            ("nation", "all", 28, 120_000),
        ],
        observations=rows * 2,
    )


def test_indicators_by_geoid(check):
    rows = [
        place(name, "DP04_0", 2) for name in ("Elm city", "Elm town", "Elm township")
    ]
    expected_names = ["Elm, AB", "Elm, AB", "Elm township, AB"]
    check(
        "indicators_by_geoid",
        "geoid geography measure_2",
        [(row["geoid"], name, 2) for row, name in zip(rows, expected_names)],
        observations=rows * 2,
        variable_catalog=[
            make_catalog_entry(
                "DP04_0", f"Estimate!!{OWNER_OCCUPIED_LABEL}!!Less than $50,000"
            )
        ],
    )


def test_delivery_progress(check):
    csv_body = "GEOID,NAME,variable,estimate,moe\n01001,Oak,V,1,\n01009,New,V,1,\n01005,Bad,V,x,"
    request = {
        "acs_year": 2020,
        "table_id": "B25001",
        "geo_level": "county",
        "state_fips": "01",
    }
    response_body = (
        '[["NAME","VE","state","county"],["Oak","1","01","001"],["Ash","1","01","003"]]'
    )
    rows = [
        county("B25001_001", 1, geoid=geoid) for geoid in ("01001", "01003", "01005")
    ]
    check(
        "delivery_progress",
        "acs_year geo_level expected delivered outstanding unexpected",
        [(2020, "county", 3, 3, 1, 1), (2020, "tract", 1, 0, 1, 0)],
        observations=[
            *rows,
            tract(1, "DP04_1", 1),
            county("S1811_1", 1, acs_year=2018),
        ],
        extract_files=[make_extract_file(1, csv_body)] * 2,
        crosscheck_responses=[
            {
                "response_id": 1,
                **request,
                "fetched_at": timestamp_at(0),
                "status_code": 200,
                "body": response_body,
            }
        ],
    )


def test_indicator_reliability(check):
    values = [(100, 16.45), (100, 82.25), (0, 5), (100, None)]
    rows = [
        county(f"B25001_00{n}", estimate, moe=moe)
        for n, (estimate, moe) in enumerate(values)
    ]
    expected = [(2019, "total_housing_units", "01001", 4, 2, 1, 0.5)]
    check("indicator_reliability", "*", expected, observations=rows * 2)


def test_dashboard_scope_check(check):
    rows = [
        county("A_1", 1),
        tract(1, "A_1", 1),
        tract(1, "A_2", 1),
        place("Elm city", "A_1", 1),
    ]
    check(
        "dashboard_scope_check",
        "*",
        [(1, True, 1, 1, ["Ash", "elm"]), (2, False, 0, 0, [])],
        observations=[*rows, place("Ash city", "A_1", 1, acs_year=2018)],
        dashboards=[
            {
                "dashboard_id": 1,
                **OAK_COUNTY,
                "place_prefixes": ["elm", "Elm", "Elm c", "Ash", "", None],
            },
            {"dashboard_id": 2, "state_fips": "01", "county_fips": "999"},
        ],
    )


def test_sheet_history_audit(check):
    rows = [
        ["Oak County, AB", f"{year - 4}-{year}", "1,200"] for year in (2019, 2018, 2017)
    ]
    header = ["Geography", "Year", "Total Units"]
    malformed_row = ["Oak County, AB", "2015-2019", "n/a"]
    check(
        "sheet_history_audit",
        "row_no sources status",
        [(2, 1, "match"), (3, 1, "differs"), (4, 0, "no_source")],
        sheet_rows=make_sheet_tab(
            1, "total_housing_units", header, *rows, malformed_row
        ),
        indicator_history=history(
            "total_housing_units",
            {"measure_1": 1200},
            {"period": "2014-2018", "measure_1": 1300},
        ),
    )


def test_pooled_median_home_value_groups_tracts_with_null_county(check):
    null_county_tracts = [
        tract(2, "DP04_0082", 4),
        tract(3, "DP04_0082", 4, state_fips="02"),
    ]
    check(
        "pooled_median_home_value",
        "area_level area homes median_value",
        [
            ("county", "01001", 2, 25_000),
            ("county", None, 8, 75_000),
            ("state", "01", 6, 62_500),
            ("state", "02", 4, 75_000),
            ("nation", "all", 10, 68_750),
        ],
        observations=[
            tract(1, "DP04_0081", 2),
            *(row | {"county_fips": None} for row in null_county_tracts),
        ],
    )


def test_without_margins_drops_moe_column_and_preserves_rows(spark, tmp_path):
    rows = [
        county("A_1", 5, moe=1),
        county("A_1", 5, moe=1),
        place("Elm city", "A_1", None),
    ]
    data_dir = make_tables(spark, tmp_path, observations=rows).folder
    result_df = discover_jobs()["without_margins"](spark, data_dir)
    assert [row.asDict() for row in result_df.collect()] == [
        county("A_1", 5)
    ] * 2 + rows[2:]


def test_without_repeats_treats_nulls_as_equal(check):
    rows = [
        county("A_1", None),
        county("A_2", 0, moe=0),
        place("Elm city", "A_1", None),
    ]
    check(
        "without_repeats",
        "acs_year county_fips variable estimate moe",
        [
            (2019, "001", "A_1", None, None),
            (2019, "001", "A_2", 0, 0),
            (2019, None, "A_1", None, None),
            (2018, "001", "A_1", None, None),
        ],
        observations=[*rows * 3, county("A_1", None, acs_year=2018)],
    )


def test_rows_per_figure_groups_by_all_columns_before_the_measures(spark, tmp_path):
    owner_dims = {"dim_1": "Owner Occupied", "dim_2": "Less than $5,000"}
    revisions = [
        owner_dims | {"measure_1": 9},
        owner_dims | {"measure_1": 8, "measure_2": 1},
    ]
    history_rows = history(
        "income_by_tenure", *revisions, owner_dims | {"period": "2013"}, {}, {}, {}
    )
    history_rows += history("total_housing_units", *revisions, {"geography": "Elm, AB"})
    job = discover_jobs()["rows_per_figure"]
    data_dir = make_tables(spark, tmp_path, indicator_history=history_rows).folder
    assert job(spark, data_dir).columns == [
        "Geography",
        "Year",
        "Tenure",
        "Median HH Income",
        "Rows",
    ]
    assert set(collect_tuples(job(spark, data_dir))) == {
        ("Oak County, AB", "2015-2019", *owner_dims.values(), 2),
        ("Oak County, AB", "2013", *owner_dims.values(), 1),
        ("Oak County, AB", "2015-2019", None, None, 3),
    }
    assert set(collect_tuples(job(spark, data_dir, TOTAL_HOUSING_UNITS))) == {
        ("Oak County, AB", "2015-2019", 2),
        ("Elm, AB", "2015-2019", 1),
    }


def test_republish_one_indicator_preserves_duplicates_in_other_indicators(check):
    label = "Estimate!!Owner-occupied!!All!!HOUSEHOLD INCOME!!Less than $5,000"
    duplicates = [{"period": "2009-2013", "measure_1": 7}] * 2
    check(
        "republish_one_indicator",
        "indicator period measure_1",
        [
            ("income_by_tenure", "2015-2019", 9),
            ("income_by_tenure", "2009-2013", 7),
            *[("income_by_age", "2009-2013", 7)] * 2,
        ],
        indicator_history=history("income_by_tenure", *duplicates)
        + history("income_by_age", *duplicates),
        **make_labelled_estimates("S2503", {label: 9}),
    )


def test_dashboard_history_carryover(check):
    header = ["Geography", "Year", "Total Units"]
    estimates_by_year = {2016: 6, 2017: None, 2018: 8, 2019: 9}
    check(
        "dashboard_history_carryover",
        "period measure_1 published",
        [
            ("2013-2017", None, True),
            ("2014-2018", 8, True),
            ("2015-2019", 5, True),
            ("2015-2019", 9, False),
        ],
        dashboards=[{"dashboard_id": 1, **OAK_COUNTY}],
        observations=[
            county("B25001_001", value, acs_year=year)
            for year, value in estimates_by_year.items()
        ],
        sheet_rows=make_sheet_tab(
            1, "total_housing_units", header, ["Oak", "2015-2019", "5"]
        ),
    )


def make_dashboard_tables():
    """Build input tables with two releases for the dashboard refresh tests.

    The target county's two dashboards cover Ash and Elm; another county's dashboard covers Yew.
    """
    target_county = {"state_fips": "17", "county_fips": "113"}
    rows = [
        place(f"{name} city", "B25001_001", None, state_fips="17")
        for name in ("Ash", "Elm", "Yew")
    ]
    rows += [
        county("DP04_0141P", 30, **target_county),
        county("DP04_0141P", 1, **target_county | ASH_COUNTY),
    ]
    housing_unit_rows = (
        {"geography": f"{name}, AB", "period": "2013"} for name in ("Ash", "Elm", "Yew")
    )
    return {
        "state_names": [
            {"state_fips": "17", "state_name": "Abalia", "state_abbr": "AB"}
        ],
        "observations": [
            row | {"acs_year": year} for row in rows for year in (2018, 2019)
        ],
        "indicator_history": history(
            "total_housing_units", *housing_unit_rows, {"geography": "Ash, AB"}
        )
        + history("cost_burden_by_tenure", {"dim_1": "Renters", "measure_1": 20}),
        "dashboards": [
            {"dashboard_id": 1, **target_county, "place_prefixes": ["Elm", None, ""]},
            {"dashboard_id": 2, **target_county, "place_prefixes": ["Ash", "Elm"]},
            {
                "dashboard_id": 3,
                **target_county,
                "county_fips": "003",
                "place_prefixes": ["Yew"],
            },
        ],
    }


def test_refresh_one_county_includes_places_from_all_its_dashboards(check):
    periods = ("2013", "2015-2019")
    expected_places = [
        (name, period, None) for name in ("Ash, AB", "Elm, AB") for period in periods
    ]
    expected = [("Oak County, AB", "2015-2019", 30), *expected_places]
    check(
        "refresh_one_county",
        "geography period measure_1",
        expected,
        **make_dashboard_tables(),
    )


def test_refresh_widened_area(check):
    check(
        "refresh_widened_area",
        "geography period measure_1 carried_over",
        [
            ("Oak County, AB", "2014-2018", 30, True),
            ("Oak County, AB", "2015-2019", 30, False),
            *(
                ("Ash, AB", period, None, True)
                for period in ("2013", "2014-2018", "2015-2019")
            ),
            ("Elm, AB", "2015-2019", None, False),
        ],
        **make_dashboard_tables(),
    )
