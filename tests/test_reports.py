"""Test quality checks and analyses on catalogs and values not covered by the generated data."""

import numpy as np
import pytest

from rooftally.analysis import jobs as analysis
from rooftally.crosscheck import render_sql
from rooftally.quality import jobs as quality
from rooftally.quality.coverage import sample_geographies
from rooftally.sources.tables import Tables
from tests.builders import (
    collect_row_counts,
    county,
    make_catalog_entry,
    history,
    collect_tuples,
    make_tables,
    place,
    tract,
)
from tests.comparison import assert_matches_sql, run_sql


def test_harmonize_series_follows_links_in_both_directions(spark, tmp_path):
    catalog = [
        make_catalog_entry("T_2", "Rent (2014):", 2014),
        make_catalog_entry("T_1", "rent (old)", 2014),
        make_catalog_entry("T_3", "RENT (2015)", 2015),
        make_catalog_entry("T_3", "Reworded", 2016),
        make_catalog_entry("T_1", "A reused code", 2015),
        make_catalog_entry("U_1", "Rent (2015)", 2015),
        make_catalog_entry("T_3", "Reworded", 2018),
    ]
    rows = [county(row["variable"], 1, acs_year=row["acs_year"]) for row in catalog]
    rows.append(county("T_9", 1))
    source = make_tables(spark, tmp_path, variable_catalog=catalog, observations=rows)
    origins_df = analysis.harmonize_series(spark, source.folder).drop(
        "geoid", "estimate"
    )
    assert set(collect_tuples(origins_df)) == {
        (2014, "T_1", 2014, "T_1"),
        (2014, "T_2", 2014, "T_1"),
        (2015, "T_3", 2014, "T_1"),
        (2016, "T_3", 2014, "T_1"),
        (2015, "T_1", 2015, "T_1"),
        (2015, "U_1", 2015, "U_1"),
        (2018, "T_3", 2018, "T_3"),
        (2019, "T_9", None, None),
    }


def test_completeness_handles_tables_with_more_than_64_variables(spark, tmp_path):
    codes = [f"DP04_{line:04d}" for line in range(140)]
    missing_codes = [codes[line] for line in (0, 63, 64, 127, 139)]
    rows = [tract(1, code, None) for code in codes if code not in missing_codes]
    rows += [tract(2, code, 1) for code in codes] + [tract(3, "OTHER_1", 1)]
    catalog = [make_catalog_entry(code, "Estimate") for code in codes]
    source = make_tables(spark, tmp_path, observations=rows, variable_catalog=catalog)
    report_df = quality.extract_completeness(spark, source.folder).orderBy("geoid")
    assert collect_tuples(
        report_df.select("geoid", "expected", "missing_variables")
    ) == [
        ("01001000001", 140, missing_codes),
        ("01001000003", 140, codes),
    ]


def test_audit_matches_values_across_bucket_boundaries(spark, tmp_path):
    source_values = {"Elm city": 1.00049, "Elm town": -0.00002, "Elm": None}
    statuses = {
        1.00052: "match",
        1.0006: "differs",
        0.00002: "match",
        0.0: "match",
        None: "match",
    }
    history_rows = history(
        "total_housing_units", *({"measure_1": value} for value in statuses), {}
    )
    source = make_tables(
        spark,
        tmp_path,
        observations=[
            place(name, "B25001_001", value) for name, value in source_values.items()
        ],
        indicator_history=[row | {"geography": "Elm, AB"} for row in history_rows[:-1]]
        + history_rows[-1:],
    )
    audit_df = quality.history_source_audit(spark, source.folder).orderBy("row_id")
    expected = [(3, status) for status in statuses.values()] + [(0, "no_source")]
    assert collect_tuples(audit_df.select("sources", "status")) == expected


@pytest.mark.parametrize(
    "job", [quality.label_tree_sum_check, analysis.burden_rate_by_income]
)
def test_totals_with_duplicate_labels_match_reference_sql(spark, tmp_path, job):
    bracket = "Estimate!!Total:!!Renters:!!Low income"
    labels = [
        bracket,
        f"{bracket}:",
        f"{bracket}:!!30 percent or more",
        f"{bracket}!!Less",
    ]
    estimates = {
        "01001": [10, 7, 3, 4],
        "01003": [None, 9, 3, 4],
        "01005": [0, 0, 3, None],
    }
    rows = [
        county(f"B25106_{n}", value, geoid=geoid, moe=2)
        for geoid, values in estimates.items()
        for n, value in enumerate(values)
    ]
    rows += [county(f"B25106_{n}", 8, geoid="01007") for n in (1, 2)]
    catalog = [
        make_catalog_entry(f"B25106_{n}", label) for n, label in enumerate(labels)
    ]
    source = make_tables(spark, tmp_path, observations=rows, variable_catalog=catalog)
    result_df = job(spark, source.folder)
    assert result_df.count() >= 2
    assert_matches_sql(result_df, render_sql(job.__name__), source.folder)


def test_ranking_keeps_all_ties_at_rank_ten(spark, tmp_path, many_partitions):
    shares = [*range(60, 51, -1), 40, 40, 40, 39]
    rows = [
        county(code, share / 2, geoid=f"01{n:03d}")
        for n, share in enumerate(shares)
        for code in ("DP04_0141P", "DP04_0142P")
    ]
    data_dir = make_tables(spark, tmp_path, observations=rows).folder
    ranks = [
        row.state_rank
        for row in analysis.cost_burden_ranking(spark, data_dir).collect()
    ]
    assert sorted(ranks) == [*range(1, 10), 10, 10, 10]


def test_approx_map_breaks_have_rank_error_within_one_percent(spark, large_data):
    breaks = {
        row[:3]: row[3:]
        for row in collect_tuples(analysis.approx_map_breaks(spark, large_data))
    }
    groups = run_sql(
        "SELECT acs_year, variable, coalesce(state_fips, 'all'), list(estimate ORDER BY estimate) "
        "FROM (SELECT DISTINCT * FROM observations) "
        "WHERE geo_level = 'tract' AND estimate IS NOT NULL "
        "GROUP BY acs_year, variable, ROLLUP (state_fips)",
        large_data,
    ).to_pandas()
    assert len(breaks) == len(groups)
    quantiles = np.array([0.2, 0.4, 0.6, 0.8])
    for *key, values in groups.itertuples(index=False):
        count, *cutoffs = breaks[tuple(key)]
        lower_ranks = values.searchsorted(cutoffs)
        upper_ranks = values.searchsorted(cutoffs, "right")
        assert (
            count == len(values)
            and cutoffs == sorted(cutoffs)
            and (lower_ranks < upper_ranks).all()
        )
        assert (lower_ranks <= (quantiles + 0.01) * count).all()
        assert (upper_ranks >= (quantiles - 0.01) * count).all()


def test_approx_coverage_is_close_to_exact_counts(spark, large_data):
    rows = collect_tuples(quality.approx_geography_coverage(spark, large_data))
    approx_counts = {row[:3]: row[3:] for row in rows}
    exact_counts = run_sql(
        "SELECT coalesce(acs_year::VARCHAR, 'all'), coalesce(table_id, 'all'), "
        "coalesce(state_fips, 'all'), count(*), count(DISTINCT geoid) FROM observations "
        "WHERE estimate IS NOT NULL GROUP BY CUBE (acs_year, table_id, state_fips)",
        large_data,
    ).to_pandas()
    assert len(rows) == len(exact_counts)
    for *key, row_count, geography_count in exact_counts.itertuples(index=False):
        assert approx_counts[tuple(key)] == (
            row_count,
            pytest.approx(geography_count, rel=0.03),
        )


def test_stratified_sample_is_unbiased_and_independent_of_row_order(spark, large_data):
    release_df = Tables(spark, large_data).observations.where("acs_year = 2019")
    sample_df = quality.preview_sample(spark, large_data)
    assert collect_row_counts(sample_df) == collect_row_counts(
        sample_geographies(release_df.repartition(5))
    )
    assert collect_row_counts(sample_df) != collect_row_counts(
        sample_geographies(release_df, seed=1)
    )

    strata = run_sql(
        "SELECT state_fips, geo_level, list(DISTINCT geoid ORDER BY geoid) AS geoids "
        "FROM observations WHERE acs_year = 2019 GROUP BY ALL",
        large_data,
    ).to_pylist()
    samples_by_stratum = sample_df.toPandas().groupby(["state_fips", "geo_level"])
    percentile_ranks = []
    for stratum in strata:
        geoids = stratum["geoids"]
        stratum_sample = samples_by_stratum.get_group(
            (stratum["state_fips"], stratum["geo_level"])
        )
        assert sorted(stratum_sample.draw) == list(range(1, min(5, len(geoids)) + 1))
        assert (
            stratum_sample.geoid.is_unique
            and stratum_sample.weight.sum() == pytest.approx(len(geoids))
        )
        percentile_ranks += [
            (geoids.index(geoid) + 0.5) / len(geoids) for geoid in stratum_sample.geoid
        ]
    assert np.mean(percentile_ranks) == pytest.approx(0.5, abs=0.05)
