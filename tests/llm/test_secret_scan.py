"""Tests for secret detection and false-positive filtering.

All credentials here are synthetic test data generated from seeded random characters.
"""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from rooftally.llm import jobs, secret_scan
from rooftally.llm.secret_scan import find_candidates, fit_scanner, frequent_words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    deduplicate_texts_by_id,
)

FINDINGS_SCHEMA = (
    "before string, candidate string, after string, path string, is_secret boolean"
)


def made_up_finding(seed):
    rng = random.Random(seed)
    alphabet = rng.choice(["0123456789abcdef", string.ascii_letters + string.digits])
    value = "".join(rng.choices(alphabet, k=rng.choice([24, 32, 40])))
    word = "".join(rng.choices(["house", "keeping", "record", "store"], k=4))
    name = rng.choice(["token", "api_key", "password"])
    return [
        (f'{name} = "', value, '" and', "app/main.py", True),
        (f"{name.upper()}=", value, "\n", "deploy/.env", True),
        ('commit = "', value, '" and', "app/main.py", False),
        (f'{name} = "', word, '" and', "app/main.py", False),
        (f'{name} = "', value, '" and', "tests/fixtures.py", False),
        ("a long ", word, " word", None, False),
    ][seed % 6]


@pytest.fixture(scope="module")
def scanner(spark):
    invalid = [(None, None, None, None, True), (None, "unlabelled", None, None, None)]
    findings = spark.createDataFrame(
        [*map(made_up_finding, range(600)), *invalid], FINDINGS_SCHEMA
    )
    return fit_scanner(findings, ["house", "keeping", "record", "store", "it's"])


def test_each_pattern_yields_candidate_with_code_point_offsets(spark):
    key = "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----"
    expected = ["made!up#1", "made-up-2", "madeup3", "m4de" * 5 + "==", key]
    text = "😀 é pw: '{}' short X={} ftp://me:{}@host {} \n{} end".format(*expected)
    rows = find_candidates(documents(spark, [text])).orderBy("start").collect()
    assert [text[row.start : row.start + row.length] for row in rows] == expected
    assert [row.candidate for row in rows] == expected
    assert (rows[0].before, rows[-1].after) == ("😀 é pw: '", " end")


def test_long_name_matched_as_candidate_remains_context_for_its_value(spark, scanner):
    name = "backup_storage_api_key"
    value = made_up_finding(6001)[1]
    docs = documents(spark, [f"{name} = {value}"])
    name_row, value_row = find_candidates(docs).orderBy("start").collect()
    assert name_row.after == f" = {value}"[:40] and value_row.before == f"{name} = "
    assert [secret.start for secret in scanner.scan(docs).first().secrets] == [
        value_row.start
    ]


def test_scan_classifies_held_out_findings_without_python_udfs(spark, scanner):
    findings = {seed: made_up_finding(seed) for seed in range(1000, 1300)}
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {before}{value}{after} {generate_text(-n, 9)}",
            path,
        )
        for n, (before, value, after, path, _) in findings.items()
    ]
    result = scanner.scan(documents(spark, rows))
    actual = collect_by_id(result)
    assert all(row.n_candidates == 1 for row in actual.values())
    assert (
        sum(actual[n].n_secrets == finding[4] for n, finding in findings.items()) >= 297
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "UDF"))


def test_scanner_learns_unlisted_context_words_from_findings(spark):
    def make_finding(seed):
        value = random.Random(seed).randbytes(16).hex()
        name = ["Schlüssel", "Prüfsumme", "Wert", "Wert"][seed % 4]
        return f'{name} = "', value, '"', None, seed % 2 == 0

    scanner = fit_scanner(
        spark.createDataFrame([*map(make_finding, range(200))], FINDINGS_SCHEMA)
    )
    assert scanner.cues == (["schlüssel"], ["prüfsumme"])
    rows = [(n, "".join(make_finding(n)[:3])) for n in range(1000, 1080) if n % 4 < 2]
    actual = collect_by_id(scanner.scan(documents(spark, rows)))
    assert {n for n, row in actual.items() if row.n_secrets} == set(
        range(1000, 1080, 4)
    )


def test_scan_detects_secret_at_end_of_long_text(spark, scanner):
    before, value, after, *_ = made_up_finding(6000)
    text = f"{LONG_TEXT} {before}{value}{after}"
    [secret] = scanner.scan(documents(spark, [text])).first().secrets
    assert (secret.start, secret.length) == (text.index(value), len(value))


def test_frequent_words_counts_all_documents_and_breaks_ties_alphabetically(spark):
    docs = documents(spark, ["pear plum, fig fig fig", None, "plum apple"])
    assert frequent_words(docs, 2) == ["plum", "apple"]


def test_scan_handles_edge_cases_and_empty_input(scanner, odd_docs, no_docs):
    actual = collect_by_id(scanner.scan(odd_docs))
    assert actual.keys() == deduplicate_texts_by_id(EDGE_CASE_ROWS).keys()
    assert actual[7].n_candidates == 1 and all(
        row.secrets == [] for row in actual.values()
    )
    assert scanner.scan(no_docs).collect() == []


def test_untrained_scanner_raises_only_when_candidates_exist(spark):
    untrained = fit_scanner(spark.createDataFrame([], FINDINGS_SCHEMA))
    assert untrained.scan(documents(spark, ["no candidate"])).first().secrets == []
    with pytest.raises(Exception, match="No labelled findings"):
        untrained.scan(documents(spark, ["a" * 16])).collect()


def test_compiled_trees_match_fitted_tree_predictions(spark, monkeypatch):
    models = []
    original_fit = RandomForestClassifier.fit

    def fit_spy(classifier, train_df):
        models.append(original_fit(classifier, train_df))
        return models[-1]

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    # Flip every fifth label so that the trees grow deep and disagree.
    noisy_rows = [
        (*row[:4], row[4] ^ (n % 5 == 0))
        for n in range(500)
        for row in [made_up_finding(n)]
    ]
    scanner = fit_scanner(
        spark.createDataFrame(noisy_rows[:400], FINDINGS_SCHEMA), trees=7
    )
    scored = scanner.score(spark.createDataFrame(noisy_rows[400:], FINDINGS_SCHEMA))
    rows = scored.select(
        "score", secret_scan._build_features((), scanner.cues)
    ).collect()
    trees = models[0].trees
    for score, features in rows:
        assert score == sum(tree.predict(Vectors.dense(features)) for tree in trees) / 7
    assert len({row.score for row in rows}) > 3


def test_job_trains_on_findings_in_data_dir(spark, tmp_path):
    findings = spark.createDataFrame(
        [*map(made_up_finding, range(300))], FINDINGS_SCHEMA
    )
    findings.write.parquet(str(tmp_path / "findings.parquet"))
    rows = [
        (n, "".join(row[:3]), row[3])
        for n in range(600, 606)
        for row in [made_up_finding(n)]
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = jobs.secret_findings(spark, str(tmp_path))
    assert collect_by_id(result.where("n_secrets = 1")).keys() == {600, 601}
