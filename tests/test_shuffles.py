"""Large jobs minimize shuffles and bound the rows per task. All test data is synthetic."""

import re

import pytest

from rooftally.analysis import jobs as analysis
from rooftally.indicators import definitions
from rooftally.ingest.corrections import upsert_corrections
from rooftally.ingest.store import ObservationStore
from rooftally.operators import joins, shuffles
from rooftally.plans import refresh
from rooftally.plans.publish import PublishedTables
from rooftally.quality import jobs as quality
from rooftally.steps import merging, summing
from tests.builders import (
    collect_row_counts,
    make_correction,
    county,
    make_catalog_entry,
    history,
    collect_tuples,
    make_tables,
    place,
    make_sheet_tab,
    read_stored_rows,
    tract,
)


def get_hash_shuffles(plan):
    """Return the keys and partition count of each hash shuffle in a plan, last shuffle first."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", re.sub(r"#\d+L?", "", plan)
    )
    return [(keys, int(num_partitions)) for keys, num_partitions in matches]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_load_shuffles_packed_rows_once(spark, tmp_path, plans_run):
    rows = [tract(n, f"A_{line}", line or None) for n in range(40) for line in range(5)]
    observations_df = make_tables(
        spark, tmp_path, observations=rows + rows[::3]
    ).observations
    store = ObservationStore(spark, str(tmp_path / "store"))
    store.load(observations_df)
    (plan,) = plans_run
    assert plan[: plan.index("MapInArrow")].count("Exchange") == 1
    assert not any("variable" in keys for keys, _ in get_hash_shuffles(plan))
    assert collect_row_counts(store.read()) == collect_row_counts(
        observations_df.distinct()
    )


def test_catch_up_merges_only_matching_period_for_later_releases(
    spark, tmp_path, monkeypatch
):
    specs = [definitions.TOTAL_HOUSING_UNITS, definitions.COST_BURDEN_BY_TENURE]
    periods = ["2005-2009", "2005-2009", None, "2015-2019"]
    source = make_tables(
        spark,
        tmp_path,
        observations=[county("B25001_001", 7, acs_year=year) for year in (2018, 2019)],
        indicator_history=history(
            specs[0].name, *({"period": p, "measure_1": 7} for p in periods)
        ),
    )
    history_row_counts = []
    original_merge = refresh.merge_history

    def merge_spy(new_rows, stored, *args, **kwargs):
        history_row_counts.append(stored.count())
        return original_merge(new_rows, stored, *args, **kwargs)

    monkeypatch.setattr(refresh, "merge_history", merge_spy)
    target = PublishedTables(spark, str(tmp_path / "published"))
    growth_df = refresh.Refresher(source, target, specs).catch_up_by_release()
    assert history_row_counts == [4, 1]
    units_growth_df = growth_df.filter(growth_df.indicator == specs[0].name).drop(
        "indicator"
    )
    assert sorted(collect_tuples(units_growth_df)) == [(2018, 4, 1), (2019, 4, 0)]
    published_periods = [row[1] for row in read_stored_rows(target.table(specs[0]))]
    assert published_periods == ["2015-2019", "2014-2018", "2005-2009", None]


def test_corrections_above_broadcast_limit_add_no_extra_shuffle(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_HASHES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "200",
        }
    )
    rows = [county("A_1", 1), county("A_2", 2), tract(1, "A_1", 3)]
    corrections = [
        make_correction(1, 0, county("A_1", 10)),
        make_correction(2, 0, county("A_3", 30)),
    ]
    source = make_tables(
        spark, tmp_path, observations=rows * 2, corrections=corrections
    )
    result_df = upsert_corrections(source.observations, source.corrections)
    _, unchanged_rows_plan = re.split(r"\n   \+- ", get_executed_plan(result_df))
    assert [keys for keys, _ in get_hash_shuffles(unchanged_rows_plan)] == [
        "_subject"
    ] * 2
    expected = [(2, "kept"), (3, "kept"), (10, "updated"), (30, "inserted")]
    assert sorted(collect_tuples(result_df.select("estimate", "action"))) == expected


@pytest.mark.parametrize("batch_rows", ["3", "1000"])
def test_packed_row_deduplication_matches_distinct(
    spark, tmp_path, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    values = [0.0, -0.0, None, float("nan"), -float("nan"), 1.5]
    rows = [
        county("A_1", value, geoid=geoid)
        for geoid in ("01001", None)
        for value in values
    ]
    rows += [county("A_1", 1.5, moe=1), county("A_1", 1.5, geo_name=None), {}]
    source = make_tables(spark, tmp_path, observations=rows + rows[::-1])
    result_df = summing.without_repeats(spark, source.folder)
    assert [keys for keys, _ in get_hash_shuffles(get_executed_plan(result_df))] == [
        "_subject"
    ]
    expected_df = source.observations.distinct()
    assert sorted(map(repr, result_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


@pytest.mark.parametrize("namesakes", [3, 300])
def test_source_audit_salts_only_skewed_keys(spark, tmp_path, namesakes):
    rows = [
        place("Elm city", "B25001_001", n + 0.00049, geoid=f"01{n}")
        for n in range(namesakes)
    ]
    history_rows = [
        {"geography": "Elm, AB", "measure_1": value}
        for value in (1.00052, 1.0006, None)
    ]
    source = make_tables(
        spark,
        tmp_path,
        observations=[*rows, county("B25001_001", 5)],
        indicator_history=history(
            "total_housing_units", *history_rows, {"measure_1": 5}, {"dim_1": "x"}
        ),
    )
    audit_df = quality.history_source_audit(spark, source.folder)
    assert ("_salt" in get_executed_plan(audit_df)) == (namesakes == 300)
    expected = [(namesakes, status) for status in ("match", "differs", "differs")]
    expected += [(1, "match"), (0, "no_source")]
    assert (
        collect_tuples(audit_df.orderBy("row_id").select("sources", "status"))
        == expected
    )


def test_code_set_totals_use_one_shuffle_sized_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 4)
    num_tracts = spark.sparkContext.defaultParallelism + 3
    rows = [tract(n, code, 2) for n in range(num_tracts) for code in ("A_1", "A_2")]
    code_sets = [{"set_id": 1, "label": "Both", "variables": ["A_1", "A_2"]}]
    source = make_tables(spark, tmp_path, observations=rows * 2, code_sets=code_sets)
    totals_df = analysis.code_set_totals(spark, source.folder)
    post_join_plan, _ = get_executed_plan(totals_df).split("BroadcastHashJoin")
    assert get_hash_shuffles(post_join_plan) == [("acs_year, geoid", num_tracts)]
    assert collect_row_counts(totals_df.select("members", "total")) == {
        (2, 4): num_tracts
    }


def test_bracket_pivot_uses_one_shuffle_sized_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 4)
    num_tracts = spark.sparkContext.defaultParallelism + 3
    measure_types = {"DP04_0081": "Estimate", "DP04_0081P": "Percent"}
    rows = [
        tract(n, code, value)
        for n in range(num_tracts)
        for code, value in zip(measure_types, (8, 2))
    ]
    catalog_rows = [
        make_catalog_entry(
            code, f"{measure_types[code]}!!VALUE!!Owner-occupied units!!Low"
        )
        for code in measure_types
    ]
    source = make_tables(
        spark, tmp_path, observations=rows * 2, variable_catalog=catalog_rows
    )
    pivoted_df = summing.pivot_value_brackets(spark, source.folder)
    assert get_hash_shuffles(get_executed_plan(pivoted_df)) == [
        ("acs_year, geoid", num_tracts)
    ]
    assert collect_row_counts(pivoted_df.select("bracket", "units", "percentage")) == {
        ("Low", 8, 2): num_tracts
    }


def test_estimate_jumps_are_materialized_as_one_row_per_series(
    spark, tmp_path, plans_run
):
    years = (2017, 2018, 2019)
    rows = [
        tract(n, "A_1", 100 + n * (y - 2017), acs_year=y)
        for n in range(9)
        for y in years
    ]
    rows[-1]["estimate"] *= 10
    source = make_tables(spark, tmp_path, observations=rows)
    outliers_df = quality.estimate_jump_outliers(spark, source.folder)
    assert "Generate" not in plans_run[0]
    assert [keys for keys, _ in get_hash_shuffles(plans_run[0])] == [
        "variable, geo_level, block"
    ]
    assert collect_tuples(outliers_df.select("acs_year", "geoid")) == [
        (2019, "01001000008")
    ]


@pytest.mark.parametrize("rows", [[], [county("A_1", 1)]])
def test_no_jump_outliers_with_fewer_than_two_releases(spark, tmp_path, rows):
    source = make_tables(spark, tmp_path, observations=rows)
    assert quality.estimate_jump_outliers(spark, source.folder).isEmpty()


def test_sheet_history_audit_uses_one_shuffle(spark, tmp_path):
    cells = [["Oak County, AB", "2015-2019", "5"], ["Oak County, AB", "2015-2019", "7"]]
    cells += [["Elm, AB", "2015-2019", "5"]]
    indicator_name = "total_housing_units"
    header = ["Geography", "Year", "Total Units"]
    source = make_tables(
        spark,
        tmp_path,
        sheet_rows=make_sheet_tab(1, indicator_name, header, *cells),
        indicator_history=history(
            indicator_name, *({"measure_1": value} for value in (5, 5, 6))
        ),
    )
    audit_df = quality.sheet_history_audit(spark, source.folder)
    assert len(
        get_hash_shuffles(get_executed_plan(audit_df))
    ) == 1 and "Join" not in get_executed_plan(audit_df)
    expected = [(2, "match"), (2, "differs"), (0, "no_source")]
    assert (
        collect_tuples(audit_df.orderBy("row_no").select("sources", "status"))
        == expected
    )


def test_history_sort_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch, plans_run
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    history_rows = history(
        "total_housing_units", *({"batch": n} for n in range(2 * num_partitions))
    )
    source = make_tables(spark, tmp_path, indicator_history=history_rows)
    ranked_df = merging.rank_history_by_dashboard_order(spark, source.folder)
    assert re.findall(r"Exchange rangepartitioning\(.*, (\d+)\), ", plans_run[0]) == [
        str(num_partitions)
    ]
    batches = [row.batch for row in ranked_df.orderBy("position").collect()]
    assert batches == [*reversed(range(2 * num_partitions))]
