"""Test the label model on votes with known ground truth and the classifier on held-out examples."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rooftally.llm.label_model import fit_label_model
from rooftally.llm.toxicity import drop_toxic, fit_toxicity
from rooftally.llm.toxicity_classifier import fit_classifier
from rooftally.llm.toxicity_voters import PATTERNS, Voters
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)

# Synthetic toxic vocabulary for these tests: English insults and slurs in an invented language.
INSULTS = ["idiot", "loser", "scum", "pathetic", "moron", "trash"]
SLURS = [f"qwyx{suffix}" for suffix in "abcdefghijklmnop"]


def make_toxic_text(seed, words):
    rng = random.Random(seed)
    return f"{generate_text(seed, 60)} {' '.join(rng.sample(words, 4))}, {generate_text(-seed, 30)}"


def scores(spark, model, texts):
    scored_df = documents(spark, texts).select("doc_id", model.score(col("text")))
    return [score for _, score in sorted(scored_df.collect())]


def test_label_model_recovers_voter_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    recall = np.array([0.9, 0.8, 0.7, 0.6, 0.5])
    false_positive_rate = np.array([0.02, 0.05, 0.01, 0.1, 0.2])
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], recall, false_positive_rate
    )
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)]
    ).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(vote_patterns, counts, np.zeros((len(counts), 2)))
    assert np.allclose(
        model.accuracies[:5],
        np.column_stack([1 - false_positive_rate, recall]),
        atol=0.02,
    )
    assert model.dependence[4, 5] > 0.3 > 0.01 > model.dependence[0, 1]
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.97


def test_posteriors_match_reference_expectation_maximization():
    rng = np.random.default_rng(1)
    rates = np.where(rng.random((3000, 1)) < 0.3, 0.7, 0.1)
    votes, counts = np.unique(
        (rng.random((3000, 5)) < rates) * 1, axis=0, return_counts=True
    )
    labeled = (
        np.column_stack([votes.sum(axis=1) < 2, votes.sum(axis=1) > 2])
        * counts[:, None]
        * 0.9
    )
    model = fit_label_model(votes, counts, labeled)

    def likelihood(row, weights, prior_rate):
        def smoothed_count(*voters):
            matches = (votes[:, voters] == row[[*voters]]).all(axis=1)
            prior = math.prod(prior_rate if row[v] else 1 - prior_rate for v in voters)
            return weights[matches].sum() + 2 * prior

        parents = [*enumerate(model.parents)][1:]
        return smoothed_count(0) * math.prod(
            smoothed_count(v, parent) / smoothed_count(parent) for v, parent in parents
        )

    posterior, unlabeled = (votes.sum(axis=1) >= 2) * 1.0, counts - labeled.sum(axis=1)
    for _ in range(100):
        clean = np.array(
            [
                likelihood(v, labeled[:, 0] + unlabeled * (1 - posterior), 0.01)
                for v in votes
            ]
        )
        toxic = np.array(
            [likelihood(v, labeled[:, 1] + unlabeled * posterior, 0.3) for v in votes]
        )
        posterior = toxic / (clean + toxic)
    assert model.posterior(votes) == pytest.approx(posterior, abs=1e-3)


def plain_features(text):
    words = text.split()
    counts = Counter(("listed", word) for word in words if word in INSULTS)
    counts.update(
        ("listed", name)
        for name, pattern in PATTERNS.items()
        if re.search(pattern, text)
    )
    counts.update(("gram", ngram) for ngram in {*words, *zip(words, words[1:])})
    return {
        key: count / math.sqrt(1 + len(words) / 100) for key, count in counts.items()
    }


def reference_scores(texts, labels):
    """Return scores after minimizing the classifier's objective on dense unigram/bigram features."""
    rows = [*map(plain_features, texts)]
    keys = [*{key for row in rows for key in row}]
    features = np.array([[row.get(key, 0) for key in keys] for row in rows])
    is_listed = np.array([kind == "listed" for kind, _ in keys])
    design_matrix = np.column_stack(
        [np.ones(len(rows)), features @ is_listed, features]
    )
    prior = np.array([-4, 2.5, *np.zeros(len(keys))])
    l2_penalty = np.array([0.1, 0.1, *np.where(is_listed, 1, 0.1)])
    l1_penalty = np.array(
        [0, 0, *(~is_listed * (1 + np.linalg.norm(features, axis=0) / 2))]
    )
    weights = prior.copy()
    step_size = 4 / np.linalg.norm(design_matrix, 2) ** 2
    for _ in range(20_000):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        weights -= step_size * (
            (probs - labels) @ design_matrix + l2_penalty * (weights - prior)
        )
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size * l1_penalty, 0
        )
    return probs


def test_classifier_matches_dense_fit_with_positive_and_negative_bigram_weights(spark):
    phrase_labels = {
        "go away": 1,
        "away go": 0,
        "go": 0,
        "trash": 0.9,
        "trash can": 0,
        "hurt you": 0.8,
    }
    rng = random.Random(0)
    filler = "ka lo mi ren tu".split()
    texts = [
        f"{rng.choice(filler)} {phrase} {rng.choice(filler)}"
        for phrase in [*phrase_labels] * 40
    ]
    labels = np.array([*phrase_labels.values()] * 40)
    rows = [(n, text.encode(), float(labels[n])) for n, text in enumerate(texts)]
    train_df = spark.createDataFrame(rows, "doc_id long, text binary, label double")
    actual = fit_classifier(train_df, INSULTS).scores(pa.array(texts).cast(pa.binary()))
    assert actual == pytest.approx(reference_scores(texts, labels), abs=0.01)
    assert ((actual > 0.5) == (labels > 0.5)).all()


def test_learns_phrase_flagged_only_by_pattern_voters(spark):
    threat = "shut up or I will hurt you"
    texts = [generate_text(n, 90) for n in range(300)]
    texts += [
        f"{generate_text(n, 60)} {threat}, {generate_text(n + 999, 30)}"
        for n in range(300, 340)
    ]
    model = fit_toxicity(documents(spark, texts))
    held_out = [
        f"{generate_text(-1, 50)} {threat}",
        "go to hell, f*ck, kill yourself",
        "up to you",
        "",
    ]
    seen_threat, unseen_threat, clean, empty = scores(spark, model, held_out)
    assert min(seen_threat, unseen_threat) > 0.5 > max(clean, empty)


def test_learns_terms_when_most_documents_are_toxic(spark):
    texts = [make_toxic_text(n, SLURS) for n in range(270)] + [
        generate_text(n, 90) for n in range(270, 300)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 270)) for n in range(300)], ["doc_id", "toxic"]
    )
    assert "qwyx*" in fit_toxicity(documents(spark, texts), labels_df).voters.terms


def test_voters_match_lexicons_stems_and_patterns():
    voters = Voters.with_learnt_terms(["qwyx*", "idiot"])
    texts = [
        "«IDIOT»,shut up",
        "Qwyxling qwyx",
        "idiomatic",
        "",
        "idiot " + "calm " * 1000,
    ]
    votes = voters.unpack(voters.vote(pa.array(texts).cast(pa.binary())))
    fired = [
        {name.split()[0] for name, vote in zip(voters.names, row) if vote}
        for row in votes
    ]
    assert fired == [
        {"stupidity", "learnt", "dismissal"},
        {"learnt", "repeated"},
        *[set()] * 3,
    ]


def test_classifier_generalizes_beyond_voter_terms_without_labels(spark):
    texts = [generate_text(n, 90) for n in range(300)]
    texts += [
        f"{make_toxic_text(n, INSULTS)} {make_toxic_text(n + 99, SLURS)}"
        for n in range(300, 340)
    ]
    model = fit_toxicity(documents(spark, texts))
    assert not any(term.startswith("qwyx") for term in model.voters.terms)
    held_out = [
        make_toxic_text(1, SLURS),
        make_toxic_text(2, INSULTS),
        generate_text(3, 99),
    ]
    slurs, insults, clean = scores(spark, model, held_out)
    assert min(slurs, insults) > 0.5 > clean


def test_learns_new_language_from_labels_without_overfitting_to_near_duplicates(spark):
    duplicated_text = "zyzzy zorbing zeugma " + make_toxic_text(999, SLURS)
    rows = [(generate_text(n, 90), 0) for n in range(300)]
    rows += [(make_toxic_text(n, SLURS), 1) for n in range(300, 330)]
    rows += [(replace_random_words(duplicated_text, n, 1), 1) for n in range(40)]
    labels = [(n, toxic) for n, (_, toxic) in enumerate(rows)] + [
        (0, None),
        (None, 1),
        (300, 0),
    ]
    model = fit_toxicity(
        documents(spark, [text for text, _ in rows]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert "qwyx*" in model.classifier.terms and "zyzzy" not in model.classifier.terms
    toxic_at_end = f"{generate_text(5, 3000)} {' '.join(SLURS * 3)}"
    toxic, toxic_at_end, clean = scores(
        spark, model, [make_toxic_text(1, SLURS), toxic_at_end, "zyzzy zorbing zeugma"]
    )
    assert min(toxic, toxic_at_end) > 0.5 > clean


def test_drop_toxic_preserves_edge_case_rows_and_columns(odd_docs):
    filtered_df = drop_toxic(odd_docs, fit_toxicity(odd_docs))
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )


def test_empty_training_data_falls_back_to_seed_lexicons(spark, no_docs):
    model = fit_toxicity(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    null, empty, toxic = scores(spark, model, [None, "", make_toxic_text(1, INSULTS)])
    assert 0 < null == empty < 0.5 < toxic < 1
