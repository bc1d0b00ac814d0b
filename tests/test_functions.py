"""Tests for column expressions, on edge cases where Spark's built-in functions behave differently."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from rooftally.codes import COST_BURDEN_SHARES, VALUE_BRACKETS
from rooftally.functions import categories, geography, labels, measures, periods, text
from rooftally.functions.literals import is_one_of, string_array_literal
from tests.builders import collect_tuples

EDGE_CASE_TEXT = st.text("ab $.\\('{}é\nQE1", max_size=6)


def apply(spark, function, values, data_type="string"):
    df = spark.range(1, numPartitions=1)
    return list(
        df.select(*(function(lit(value).cast(data_type)) for value in values)).first()
    )


def bind_test_state(function):
    return lambda name: function(name, lit("Abalia"), lit("AB"))


CASES = {
    "first match only": (
        lambda value: text.replace_first(value, " to ", "-"),
        {"a to b to c": "a-b to c", "none": "none", "": "", None: None},
    ),
    "replacement is literal": (
        lambda value: text.replace_first(value, ".", "$5,000"),
        {"a.b.": "a$5,000b.", "ab": "ab"},
    ),
    "every prefix is anchored": (
        lambda value: text.starts_with_any(value, ["Elm city", "Oak town", "", None]),
        {"Oak town, Abalia": True, "New Oak town, Abalia": False, "oak town": False},
    ),
    "a missing label passes no test": (
        lambda value: text.contains_all(value, "a", "b", unless=["c"]),
        {"ba": True, "a": False, "abc": False, "AB": False, None: None},
    ),
    "strict numbers": (
        text.parse_decimal,
        {"1e+05": 1e5, "-.5": -0.5, "+3.": 3.0}
        | dict.fromkeys(
            ["", " 1", "1\n", "1d", "NaN", "Infinity", "0x10", ".", "1e", "١", None]
        ),
    ),
    "segment past the end": (
        lambda value: labels.segment(value, 2),
        {"a!!b": "b", "a": None, "a!!!!b": "", None: None},
    ),
    "parent path": (labels.parent_path, {"a!!b!!c": "a!!b", "a": None, None: None}),
    "wording": (
        labels.wording,
        {"Total:!!RENT (2019)!!Median (dollars)": "total!!rent !!median "},
    ),
    "age band": (
        labels.age_band,
        {"25 to 44 years": "25-44", "65 years and over": "65 and over"},
    ),
    "tract name": (
        geography.tract_name,
        {"Tract 1.02, Oak, AB": "Tract 1.02", "a; b,c": "a; b,c"},
    ),
    "dashboard name": (
        bind_test_state(geography.dashboard_name),
        {
            "Elm city, Abalia": "Elm, AB",
            "Oak township, Abalia": "Oakship, AB",
            "Elm city city, Abalia": "Elm city, AB",
            "Abalia County, Abalia": "AB County, Abalia",
            "Zélal town, Pravexia": "Zélal, Pravexia",
        },
    ),
    "anchored name": (
        bind_test_state(geography.anchored_name),
        {
            "Elm city, Abalia": "Elm, AB",
            "Oak township, Abalia": "Oak township, AB",
            "Abalia County, Abalia": "Abalia County, AB",
            "Elm city, Upper Abalia": "Elm city, Upper Abalia",
        },
    ),
    "typed release": (
        lambda value: periods.period_label(periods.parse_release(value)),
        {"2019": "2015-2019"} | dict.fromkeys(["x", "2019.0", " 2019", "19", None]),
    ),
    "release of a period": (
        periods.release_of,
        {"2009-2013": 2013} | dict.fromkeys(["2013", "2009–2013", "2009-2013 ", None]),
    ),
    "unknown condition": (
        lambda value: categories.if_else(value == "a", "yes", "no"),
        {"a": "yes", "b": "no", None: None},
    ),
    "membership is never null": (
        lambda value: categories.in_set(value, ["a"]),
        {"a": True, "b": False, None: False},
    ),
    "first class wins": (
        lambda value: categories.classify(
            value, {**COST_BURDEN_SHARES, "Late": ["DP04_0141P"]}
        ),
        {"DP04_0141P": "Renters", "Renters": None, None: None},
    ),
    "bracket rank": (
        lambda value: categories.bracket_rank(value, VALUE_BRACKETS),
        {
            "Less than $50,000": 1,
            "$1,000,000 or more": 8,
            "Not stated": None,
            None: None,
        },
    ),
}


@pytest.mark.parametrize(("function", "expected"), CASES.values(), ids=CASES)
def test_expression(spark, function, expected):
    assert apply(spark, function, expected) == list(expected.values())


@settings(max_examples=40, deadline=None, database=None)
@given(padding=EDGE_CASE_TEXT, old=EDGE_CASE_TEXT.filter(bool), new=EDGE_CASE_TEXT)
def test_replace_first_matches_str_replace(spark, padding, old, new):
    values = [padding, padding + old + padding + old]
    replaced = apply(spark, lambda value: text.replace_first(value, old, new), values)
    assert replaced == [value.replace(old, new, 1) for value in values]


def test_sql_literals_preserve_special_characters(spark):
    values = ["it's", "back\\slash\\", "${spark.app.name}", "a\nb", "Zélal", "", "%_"]
    values_df = spark.range(1).select(
        explode(string_array_literal(values)).alias("value")
    )
    assert collect_tuples(values_df.filter(is_one_of("value", values))) == [
        (value,) for value in values
    ]
    assert values_df.filter(is_one_of("value", [])).isEmpty()


def test_lenient_sum_ignores_nulls_and_strict_sum_propagates_them(spark):
    rows = [(1, None), (2, 1.0), (2, None), (3, 5.3), (3, 38.4)]
    grouped = spark.createDataFrame(rows, "key int, value double").groupBy("key")
    sums_df = grouped.agg(
        measures.lenient_sum(col("value")), measures.strict_sum(col("value"))
    )
    assert collect_tuples(sums_df.orderBy("key")) == [
        (1, 0, None),
        (2, 1, None),
        (3, 43.7, 43.7),
    ]


def test_proportion_moe_falls_back_to_ratio_formula(spark):
    def compute_moe(part_moe):
        return measures.proportion_moe(lit(50.0), part_moe, lit(100.0), lit(8.0))

    assert apply(spark, compute_moe, [5, 3, None], "double") == [0.03, 0.05, None]
