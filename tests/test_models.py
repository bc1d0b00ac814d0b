"""Validate the models against brute-force references, known results and holdout tracts."""

from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, reverse, substring, when

from rooftally.codes import HOMES_BY_VALUE, OWNED_HOMES
from rooftally.models import jobs
from rooftally.models.burden_risk import score_burden_risk
from rooftally.models.evaluation import score_table
from rooftally.models.forecast import forecast_home_values
from rooftally.models.label_matching import suggest_predecessors
from rooftally.models.profiles import (
    PROFILE_VARIABLES,
    cluster_tracts,
    mean_profile_table,
    tract_profiles,
)
from rooftally.models.raking import rake_brackets, unconverged_table
from rooftally.models.rent import impute_rents
from rooftally.operators import neighbours
from rooftally.sources.tables import Tables
from tests.builders import (
    collect_row_counts,
    county,
    make_catalog_entry,
    collect_tuples,
    make_tables,
    tract,
)
from tests.comparison import run_sql


def query_to_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def pivot_estimates(data_dir, geo_level, release=2019, keep="true"):
    """Pivot a release's estimates to one row per geography and one column per variable."""
    predicate = f"acs_year = {release} AND geo_level = '{geo_level}' AND ({keep})"
    observations = query_to_pandas(
        f"SELECT DISTINCT * FROM observations WHERE {predicate}", data_dir
    )
    return observations.pivot(index="geoid", columns="variable", values="estimate")


def load_complete_profiles(data_dir):
    profiles = pivot_estimates(data_dir, "tract")[list(PROFILE_VARIABLES.values())]
    return profiles[((profiles >= 0) & (profiles <= 100)).all(axis=1)]


def to_pandas_by_geoid(df):
    return df.toArrow().to_pandas().set_index("geoid").sort_index()


def is_holdout(geoids):
    return np.array([sum(map(int, geoid)) % 5 == 0 for geoid in geoids])


def scale_estimates_where(observations_df, condition, factor):
    scaled_estimate = when(condition, col("estimate") * factor).otherwise(
        col("estimate")
    )
    return observations_df.withColumn("estimate", scaled_estimate)


def reference_tree_fill(labels, known):
    """Fill missing tree values node by node; ``labels`` maps each code to its label without colons."""
    parent = {
        code: min(
            (c for c in labels if labels[c] == label.rpartition("!!")[0]), default=None
        )
        for code, label in labels.items()
    }
    children = {code: [c for c in labels if parent[c] == code] for code in labels}
    result = {code: (None, None) for code in labels if code not in known}
    for iteration in range(1, len(labels) + 1):
        inferred = {}
        for code in labels.keys() - known.keys():
            siblings = [c for c in children.get(parent[code], []) if c != code]
            if children[code] and all(c in known for c in children[code]):
                inferred[code] = sum(known[c] for c in children[code])
            elif parent[code] in known and all(c in known for c in siblings):
                inferred[code] = known[parent[code]] - sum(known[c] for c in siblings)
        known = known | inferred
        result |= {code: (value, iteration) for code, value in inferred.items()}
    return result


def test_tree_fill_matches_reference_implementation(spark, messy_data):
    labels = defaultdict(dict)
    known = defaultdict(dict)
    for row in run_sql("FROM variable_catalog", messy_data).to_pylist():
        table_key = (row["acs_year"], row["variable"].split("_")[0])
        labels[table_key][row["variable"]] = row["label"].replace(":", "")
    nested_tables_sql = "FROM observations WHERE table_id IN ('B25095', 'B25106')"
    for row in run_sql(nested_tables_sql, messy_data).to_pylist():
        values = known[row["acs_year"], row["table_id"], row["geoid"]]
        if row["estimate"] is not None:
            values[row["variable"]] = row["estimate"]
    expected = {
        (year, geoid, code, *fill_result): 1
        for (year, table_id, geoid), values in known.items()
        for code, fill_result in reference_tree_fill(
            labels[year, table_id], values
        ).items()
    }
    assert {row[-1] for row in expected} >= {None, 1, 2}
    assert collect_row_counts(jobs.label_tree_fill(spark, messy_data)) == expected


def test_tree_fill_prefers_child_sums_and_allows_negative_values(spark, tmp_path):
    paths = [
        "Total:",
        "Total:!!A:",
        "Total:!!A:!!x",
        "Total:!!B:",
        "Total!!B!!x",
        "Total!!B!!y",
    ]
    known_rows = [
        county(f"B25095_{n}", value) for n, value in {0: 10, 2: 7, 3: 5, 4: 9}.items()
    ]
    tables = make_tables(
        spark,
        tmp_path,
        variable_catalog=[
            make_catalog_entry(f"B25095_{n}", f"Estimate!!{p}")
            for n, p in enumerate(paths)
        ],
        observations=[*known_rows, county("B25095_unlisted", 1, geoid="01003")],
    )
    filled_df = jobs.label_tree_fill(spark, tables.folder).drop("acs_year")
    assert set(collect_tuples(filled_df)) == {
        ("01001", "B25095_1", 7, 1),
        ("01001", "B25095_5", -4, 1),
        *(("01003", f"B25095_{n}", None, None) for n in range(6)),
    }


def reference_raking(initial_units, row_totals, column_totals):
    units = initial_units.copy()
    for _ in range(3000):
        units *= column_totals / units.sum(axis=0)
        units *= (row_totals / units.sum(axis=1))[:, None]
    return units


@pytest.mark.parametrize("block_tracts", [100_000, 8])
def test_raking_matches_iterative_proportional_fitting(spark, messy_data, block_tracts):
    result = rake_brackets(Tables(spark, messy_data).observations, 2019, block_tracts)
    raked = to_pandas_by_geoid(result.units).pivot(
        columns="variable", values="raked_units"
    )
    has_county = "county_fips IS NOT NULL"
    counties = pivot_estimates(messy_data, "county", keep=has_county)[
        list(HOMES_BY_VALUE)
    ]
    tracts = pivot_estimates(
        messy_data, "tract", keep=f"{has_county} OR variable <> '{OWNED_HOMES}'"
    )
    tracts = tracts[tracts[OWNED_HOMES] > 0]
    num_checked = 0
    for geoid, county_totals in counties.iterrows():
        county_tracts = tracts[tracts.index.str.startswith(geoid)]
        if (county_totals > 0).all() and len(county_tracts):
            initial_units = (
                county_tracts[list(HOMES_BY_VALUE)].fillna(0).to_numpy() + 0.5
            )
            expected = reference_raking(
                initial_units,
                county_tracts[OWNED_HOMES].to_numpy(),
                county_totals.to_numpy(),
            )
            np.testing.assert_allclose(
                raked.loc[county_tracts.index], expected, rtol=1e-7
            )
            num_checked += len(county_tracts)
    assert num_checked == len(raked) > 50
    assert result.unconverged.isEmpty()


def make_skewed_county(spark, data_dir):
    """Build observations for tracts with only low-value homes in a mostly high-value county."""
    rows = [county(code, 10**n) for n, code in enumerate(HOMES_BY_VALUE)]
    for tract_no in range(6):
        rows += [
            tract(tract_no, OWNED_HOMES, 1000),
            tract(tract_no, HOMES_BY_VALUE[0], 10**tract_no),
        ]
        rows.append(tract(tract_no, HOMES_BY_VALUE[1], -3))
    return make_tables(spark, data_dir, observations=rows).observations


def test_raking_converges_from_skewed_initial_values(spark, tmp_path):
    units = (
        rake_brackets(make_skewed_county(spark, tmp_path), 2019)
        .units.toArrow()
        .to_pandas()
    )
    np.testing.assert_allclose(units.groupby("geoid").raked_units.sum(), 1000)
    bracket_totals = units.groupby("variable").raked_units.sum().to_numpy()
    np.testing.assert_allclose(bracket_totals[1:] / bracket_totals[:-1], 10)
    assert units.start_units.min() == 0.5


def test_raking_reports_unconverged_county_after_max_passes(spark, tmp_path, caplog):
    result = rake_brackets(
        make_skewed_county(spark, tmp_path), 2019, block_tracts=2, max_passes=1
    )
    assert collect_tuples(result.unconverged.drop("miss")) == [("01", "001")]
    assert "01001" in caplog.text


def test_raking_job_writes_all_unconverged_counties(
    spark, large_data, tmp_path, monkeypatch
):
    rake_single_pass = partial(rake_brackets, block_tracts=1, max_passes=1)
    monkeypatch.setattr(jobs, "rake_brackets", rake_single_pass)
    jobs.rake_tract_brackets(spark, large_data, str(tmp_path))
    stored_counties = collect_row_counts(
        unconverged_table(spark, str(tmp_path)).read().drop("miss")
    )
    assert len(stored_counties) > 20
    result = rake_single_pass(Tables(spark, large_data).observations, 2019)
    assert stored_counties == collect_row_counts(result.unconverged.drop("miss"))


def test_index_matches_least_squares_with_tract_fixed_effects(spark, medium_data):
    index = jobs.home_value_index(spark, medium_data).toArrow().to_pandas()
    index = index.set_index(["state_fips", "county_fips", "acs_year"]).sort_index()
    home_values = query_to_pandas(
        "SELECT DISTINCT * FROM observations "
        "WHERE geo_level = 'tract' AND variable = 'DP04_0089' AND estimate > 0",
        medium_data,
    )
    assert (
        index.tracts.tolist()
        == home_values.groupby(list(index.index.names)).size().tolist()
    )
    for county_key, county_values in home_values.groupby(["state_fips", "county_fips"]):
        years = county_values.acs_year.to_numpy()
        geoids = county_values.geoid.to_numpy()
        later_years = np.unique(years)[1:]
        design = np.hstack(
            [years[:, None] == later_years, geoids[:, None] == np.unique(geoids)]
        )
        year_effects = np.linalg.lstsq(
            design.astype(float), np.log(county_values.estimate)
        )[0][: len(later_years)]
        np.testing.assert_allclose(
            index.loc[county_key].index_value, 100 * np.exp([0, *year_effects])
        )


def test_index_chains_linked_releases_and_is_null_for_disconnected_ones(
    spark, tmp_path
):
    values = [
        (1, 2014, 100),
        (1, 2015, 110),
        (2, 2015, 500),
        (2, 2016, 1000),
        (2, 2016, 1000),
    ]
    values += [(3, 2018, 70), (3, 2019, 80), (1, 2019, 0), (2, 2019, None)]
    rows = [
        tract(tract_no, "DP04_0089", value, acs_year=year)
        for tract_no, year, value in values
    ]
    index_df = jobs.home_value_index(
        spark, make_tables(spark, tmp_path, observations=rows).folder
    )
    rounded_df = index_df.select("acs_year", F.round("index_value", 6))
    assert dict(collect_tuples(rounded_df)) == {
        2014: 100,
        2015: 110,
        2016: 220,
        2018: None,
        2019: None,
    }


def test_peers_are_nearest_neighbours_in_other_counties(spark, messy_data):
    profiles = load_complete_profiles(messy_data)
    points = profiles.to_numpy()
    counties = profiles.index.str[:5].to_numpy()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    distances[counties[:, None] == counties] = np.inf

    peers = (
        jobs.peer_tracts(spark, messy_data)
        .orderBy("geoid", "peer_rank")
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_allclose(peers.distance, np.sort(distances)[:, :5].ravel())
    pair_indices = tuple(
        profiles.index.get_indexer(peers[column]) for column in ("geoid", "peer_geoid")
    )
    np.testing.assert_allclose(peers.distance, distances[pair_indices])


def test_peer_search_partitions_small_input_across_cells(
    spark, medium_data, monkeypatch
):
    original_divide = neighbours.divide_into_cells
    cell_sizes = []

    def spy_divide_into_cells(*args):
        assigned_df, levels = original_divide(*args)
        cell_sizes.extend(
            size for _, size in assigned_df.groupBy("cell").count().collect()
        )
        return assigned_df, levels

    monkeypatch.setattr(neighbours, "divide_into_cells", spy_divide_into_cells)
    jobs.peer_tracts(spark, medium_data)
    assert len(cell_sizes) >= 8 and max(cell_sizes) < sum(cell_sizes) / 5


def optimal_k_means_cost(points, k):
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_is_near_optimal_and_deterministic_and_writes_centroids(
    spark, large_data, tmp_path
):
    profiles_df = tract_profiles(Tables(spark, large_data).observations, 2019)
    clustered = to_pandas_by_geoid(cluster_tracts(profiles_df, str(tmp_path / "first")))
    points = load_complete_profiles(large_data)
    centroids = points.groupby(clustered.tract_type).mean()

    assert centroids.index.tolist() == list(range(6))
    offsets = points.to_numpy() - centroids.loc[clustered.tract_type].to_numpy()
    np.testing.assert_allclose(
        clustered.distance, np.linalg.norm(offsets, axis=1), atol=1e-7
    )
    assert (clustered.distance**2).sum() <= 1.05 * optimal_k_means_cost(
        points.to_numpy(), 6
    )
    stored_df = (
        mean_profile_table(spark, str(tmp_path / "first")).read().orderBy("tract_type")
    )
    np.testing.assert_allclose(
        collect_tuples(stored_df.drop("tract_type")), centroids, atol=1e-7
    )
    rerun = to_pandas_by_geoid(
        cluster_tracts(profiles_df.repartition(7), str(tmp_path / "second"))
    )
    assert rerun.tract_type.equals(clustered.tract_type)


def test_rent_model_beats_median_baseline_without_target_leakage(spark, large_data):
    observations_df = Tables(spark, large_data).observations
    predictions = impute_rents(observations_df, 2019)
    rents = to_pandas_by_geoid(predictions.rows)
    published_rents = pivot_estimates(large_data, "tract").DP04_0134
    splits = np.where(is_holdout(published_rents.index), "test", "train")
    assert (
        rents.role.tolist() == np.where(published_rents > 0, splits, "impute").tolist()
    )
    assert (rents.predicted_rent > 0).all()

    test_set = rents[rents.role == "test"]
    train_median = rents[rents.role == "train"].rent.median()
    mae = (test_set.predicted_rent - test_set.rent).abs().mean()
    assert mae < 0.5 * (test_set.rent - train_median).abs().mean()
    expected_scores = {"test_tracts": len(test_set), "mean_absolute_error": mae}
    assert predictions.scores == pytest.approx(expected_scores)

    is_test_rent = col("geoid").isin(*test_set.index) & (col("variable") == "DP04_0134")
    rerun = to_pandas_by_geoid(
        impute_rents(scale_estimates_where(observations_df, is_test_rent, 7), 2019).rows
    )
    np.testing.assert_allclose(rerun.predicted_rent, rents.predicted_rent)


def test_risk_model_ranks_holdout_tracts_without_target_leakage(spark, large_data):
    observations_df = Tables(spark, large_data).observations
    predictions = score_burden_risk(observations_df, 2019)
    risks = to_pandas_by_geoid(predictions.rows)
    outcomes = pivot_estimates(large_data, "tract").reindex(
        pivot_estimates(large_data, "tract", 2018).index
    )
    burden_share = (outcomes.DP04_0141P + outcomes.DP04_0142P).round(4)
    assert risks.burdened.tolist() == [
        None if np.isnan(s) else s >= 50 for s in burden_share
    ]
    assert (risks.role == "test").tolist() == (
        burden_share.notna() & is_holdout(burden_share.index)
    ).tolist()
    assert risks.risk.between(0, 1).all()

    test_set = risks[risks.role == "test"]
    is_burdened = test_set.burdened.astype(bool)
    auc = np.greater.outer(
        test_set.risk[is_burdened].values, test_set.risk[~is_burdened].values
    ).mean()
    assert auc > 0.95
    assert predictions.scores["area_under_roc"] == pytest.approx(auc, abs=1e-3)

    is_test_outcome = col("geoid").isin(*test_set.index) & (col("acs_year") == 2019)
    rerun = to_pandas_by_geoid(
        score_burden_risk(
            scale_estimates_where(observations_df, is_test_outcome, 0.1), 2019
        ).rows
    )
    np.testing.assert_allclose(rerun.risk, risks.risk, atol=1e-9)


def test_forecast_beats_last_value_baseline_without_lookahead(spark, large_data):
    observations_df = Tables(spark, large_data).observations
    predictions = forecast_home_values(observations_df, 2019)
    forecasts = to_pandas_by_geoid(predictions.rows)
    expected = query_to_pandas(
        "SELECT geoid, arg_max(estimate, acs_year) FILTER (acs_year < 2019) AS last_value, "
        "max(estimate) FILTER (acs_year = 2019) AS actual_2019 FROM observations "
        "WHERE variable = 'DP04_0089' AND estimate > 0 GROUP BY geoid "
        "HAVING count(DISTINCT acs_year) FILTER (acs_year < 2019) >= 3 ORDER BY geoid",
        large_data,
    ).set_index("geoid")
    assert forecasts[expected.columns].equals(expected)
    assert (forecasts[["backtest_2019", "forecast_2020"]] > 0).all(axis=None)

    median_errors = (forecasts.div(forecasts.actual_2019, axis=0) - 1).abs().median()
    assert median_errors.backtest_2019 < 0.85 * median_errors.last_value
    percent_errors = [100 * median_errors.backtest_2019, 100 * median_errors.last_value]
    assert list(predictions.scores.values()) == pytest.approx(percent_errors, rel=0.01)

    perturbed_df = scale_estimates_where(observations_df, col("acs_year") == 2019, 1.5)
    rerun = to_pandas_by_geoid(forecast_home_values(perturbed_df, 2019).rows)
    np.testing.assert_allclose(rerun.backtest_2019, forecasts.backtest_2019)


@pytest.mark.parametrize(
    "job, model",
    [
        (jobs.impute_suppressed_rent, impute_rents),
        (jobs.home_value_forecast, forecast_home_values),
        (jobs.rent_burden_risk, score_burden_risk),
    ],
)
def test_job_writes_model_scores(spark, medium_data, tmp_path, job, model):
    job(spark, medium_data, str(tmp_path))
    scores = model(Tables(spark, medium_data).observations, 2019).scores
    assert dict(
        collect_tuples(score_table(spark, str(tmp_path)).read())
    ) == pytest.approx(scores)


def test_label_matching_recovers_renumbered_variables(spark, medium_data):
    tables = Tables(spark, medium_data)
    is_renumbered = (col("acs_year") == 2018) & col("variable").startswith("DP04")
    reversed_code = concat(lit("DP04_"), reverse(substring("variable", 6, 9)), lit("X"))
    code = when(is_renumbered, reversed_code).otherwise(col("variable"))
    label = concat("label", when(is_renumbered, " overall").otherwise(""))
    matches_df = suggest_predecessors(
        tables.observations.withColumn("variable", code),
        tables.catalog.withColumns({"variable": code, "label": label}),
    )
    rows = matches_df.where(is_renumbered).collect()
    assert len(rows) == tables.catalog.where(is_renumbered).count()
    is_correct = [row.variable[5:-1][::-1] == row.old_variable[5:] for row in rows]
    assert np.mean(is_correct) > 0.97
    assert all(row.code_changed and 0 < row.score <= 1 for row in rows)


def test_label_matching_disambiguates_similar_labels_by_estimates(spark, medium_data):
    matches_df = jobs.match_drifted_labels(spark, medium_data)
    size_matches = matches_df.where(
        "acs_year = 2016 AND label LIKE '%BY SIZE%'"
    ).collect()
    leaf_pairs = {
        (row.old_label.split("!!")[-1], row.label.split("!!")[-1])
        for row in size_matches
    }
    assert leaf_pairs == {("Small", "1 to 2 people"), ("Large", "3 people and over")}


MODEL_JOBS = [
    jobs.label_tree_fill,
    jobs.rake_tract_brackets,
    jobs.home_value_index,
    jobs.peer_tracts,
    jobs.tract_typology,
    jobs.impute_suppressed_rent,
    jobs.home_value_forecast,
    jobs.rent_burden_risk,
    jobs.match_drifted_labels,
]


@pytest.mark.parametrize("job", MODEL_JOBS, ids=lambda job: job.__name__)
def test_models_accept_empty_tables(spark, tmp_path, job):
    assert job(spark, make_tables(spark, tmp_path).folder).collect() == []


@pytest.mark.parametrize("rent", [None, 800])
def test_models_predict_with_minimal_training_data(spark, tmp_path, rent):
    rows = [
        tract(1, "DP04_0134", rent),
        tract(2, "DP04_0001", None),
        county("DP04_0134", 800),
    ]
    rows += [tract(1, "DP04_0001", None, acs_year=2018)]
    data_dir = make_tables(spark, tmp_path, observations=rows).folder
    rents = jobs.impute_suppressed_rent(spark, data_dir).collect()
    assert [row.predicted_rent for row in rents] == pytest.approx([800, 800])
    assert collect_tuples(jobs.rent_burden_risk(spark, data_dir)) == [
        ("01001000001", "score", None, 0.5)
    ]
