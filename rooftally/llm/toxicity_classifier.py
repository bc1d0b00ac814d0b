"""Logistic regression on soft labels, with lexicon term, regex, unigram and bigram features.

Terms and patterns have a shared weight plus a regularised per-feature offset, so rare ones stay
close to the shared weight. Unigrams and bigrams (*grams*) are identified by hash and can have
positive or negative weights. L1 regularisation keeps nearly all of them at zero, so training uses
an active set: Spark finds the grams whose gradient exceeds their penalty and adds only those to
the next fit, repeating until no new grams qualify.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, sqrt

from rooftally.llm.arrays import (
    flatten_list_column,
    factorize,
    lengths_to_run_ids,
    get_bytes_and_offsets,
)
from rooftally.llm.label_model import sigmoid
from rooftally.llm.toxicity_voters import PATTERNS, Vocabulary
from rooftally.llm.words import hash_ngrams, split_batches, span_hashes
from rooftally.operators.blocks import to_list_array

# Priors: a low baseline score, and the same positive weight for every term and pattern.
PRIOR_BIAS, PRIOR_WEIGHT = -4.0, 2.5
# A gram's L1 penalty is a constant plus a term that scales with gradient noise in frequent grams.
FIXED_PENALTY, NOISE_PENALTY = 1.0, 0.5
# Candidate grams come only from rows with at least this absolute prediction error.
_ERROR_THRESHOLD = 0.1
_STEPS, _STEP_SIZE = 400, 0.1
# Sum in fixed point (integer millionths) so that results do not depend on row order.
_FIXED_POINT_SCALE = 10**6

Cells = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Classifier:
    """Linear toxicity classifier with ``weights`` ordered as ``terms``, ``PATTERNS``, ``grams``."""

    terms: Sequence[str]
    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        row, feature, value = self.features(texts)
        return sigmoid(
            self.bias + np.bincount(row, self.weights[feature] * value, len(texts))
        )

    def features(self, texts: pa.Array) -> Cells:
        """Return the sparse feature matrix as COO ``(row, feature, value)`` arrays, sorted by row.

        Terms are counted per occurrence; patterns and grams at most once per text. Counts are
        scaled by about 1 for short texts and by the inverse square root of length for long ones.
        """
        vocabulary = Vocabulary.of(texts)
        matches = [
            pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()
        ]
        row, pattern = np.column_stack(matches).nonzero()
        hits = [vocabulary.hits(self.terms), (row, len(self.terms) + pattern)]
        if len(self.grams):
            row, gram, _ = _index_grams(vocabulary, self.grams)
            hits.append((row, len(self.terms) + len(PATTERNS) + gram))
        row, feature = map(np.concatenate, zip(*hits))
        packed_keys, counts = np.unique(row << 32 | feature, return_counts=True)
        row, feature = np.divmod(packed_keys, 1 << 32)
        return row, feature, counts * _length_norm_factors(vocabulary)[row]


def fit_classifier(train_df: DataFrame, terms: Sequence[str]) -> Classifier:
    """Train on a size-bounded DataFrame of ``doc_id, text, label``, scanning it several times."""
    model = Classifier(terms, np.empty(0, np.int64), np.empty(0), PRIOR_BIAS)
    while True:
        model, errors = _refit_weights(train_df, model)
        errors_df = train_df.join(
            broadcast(train_df.sparkSession.createDataFrame(errors)), "doc_id"
        )
        new_grams = _select_grams_by_gradient(
            errors_df.filter(F.abs("error") >= _ERROR_THRESHOLD)
        )
        if len(new_grams := np.setdiff1d(new_grams, model.grams)):
            new_grams = _select_grams_by_gradient(errors_df, new_grams)
        if not len(new_grams):
            return model
        model = replace(model, grams=np.union1d(model.grams, new_grams))


def _select_grams_by_gradient(
    errors_df: DataFrame, candidates: np.ndarray | None = None
) -> np.ndarray:
    """Return the grams whose absolute gradient, computed from ``error``, exceeds their penalty."""

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vocabulary = Vocabulary.of(batch["text"])
            row, gram, grams = _index_grams(vocabulary, candidates)
            value = _length_norm_factors(vocabulary)[row]
            gradient, sum_squares = (
                np.bincount(
                    gram, np.rint(_FIXED_POINT_SCALE * value * factor), len(grams)
                ).astype(np.int64)
                for factor in (np.asarray(batch["error"])[row], value)
            )
            yield pa.record_batch(
                {"gram": grams, "slope": gradient, "square": sum_squares}
            )

    sums = errors_df.mapInArrow(
        compute_gradients, "gram long, slope long, square long"
    ).groupBy("gram")
    sums = sums.agg(
        *(
            (F.sum(name) / _FIXED_POINT_SCALE).alias(name)
            for name in ("slope", "square")
        )
    )
    selected_df = sums.filter(
        F.abs("slope") > FIXED_PENALTY + NOISE_PENALTY * sqrt("square")
    )
    return np.sort(selected_df.select("gram").toArrow()["gram"])


def _refit_weights(
    train_df: DataFrame, model: Classifier
) -> tuple[Classifier, pa.Table]:
    """Refit ``model`` on its current features and return it with each row's ``error``."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row, feature, value = model.features(batch["text"])
            counts = np.bincount(row, None, len(batch))
            list_cols = {
                "features": to_list_array(feature, counts),
                "values": to_list_array(value, counts),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"]} | list_cols
            )

    schema = "doc_id long, label double, features array<long>, values array<double>"
    sample = train_df.mapInArrow(featurise, schema).toArrow().sort_by("doc_id")
    (feature, counts), (value, _) = flatten_list_column(
        sample["features"]
    ), flatten_list_column(sample["values"])
    coo_matrix = (lengths_to_run_ids(counts), feature, value)
    num_rules = len(model.terms) + len(PATTERNS)
    bias, weights, errors = _minimise_loss(
        coo_matrix, np.asarray(sample["label"]), num_rules, len(model.grams)
    )
    error_table = pa.table({"doc_id": sample["doc_id"], "error": errors})
    return replace(model, weights=weights, bias=bias), error_table


def _minimise_loss(
    coo_matrix: Cells, labels: np.ndarray, num_rules: int, num_grams: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return bias, weights and errors from full-batch Adam with per-step L1 soft thresholding."""
    row, feature, value = coo_matrix
    is_rule = np.arange(num_rules + num_grams) < num_rules
    norms = np.sqrt(np.bincount(feature, value**2, len(is_rule)))
    prior = np.array([PRIOR_BIAS, PRIOR_WEIGHT, *np.zeros(len(is_rule))])
    l2_penalty = np.array([0.1, 0.1, *np.where(is_rule, 1, 0.1)])
    l1_penalty = np.array(
        [0, 0, *np.where(is_rule, 0, FIXED_PENALTY + NOISE_PENALTY * norms)]
    )

    params = prior.copy()
    moment1 = np.zeros(len(prior))
    moment2 = np.zeros(len(prior))
    for step in range(1, _STEPS + 1):
        weights = params[1] * is_rule + params[2:]
        weighted_sums = np.bincount(row, weights[feature] * value, len(labels))
        errors = sigmoid(params[0] + weighted_sums) - labels
        feature_grads = np.bincount(feature, errors[row] * value, len(is_rule))
        gradient = np.concatenate(
            [[errors.sum(), feature_grads[:num_rules].sum()], feature_grads]
        )
        gradient += l2_penalty * (params - prior)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        step_size = (
            _STEP_SIZE
            * (1 - step / _STEPS)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        params -= step_size * moment1
        params -= params.clip(-step_size * l1_penalty, step_size * l1_penalty)
    return float(params[0]), weights, errors


def _index_grams(vocabulary: Vocabulary, grams: np.ndarray | None) -> Cells:
    """Return text indices, gram indices and the indexed ``grams`` (all grams found, if None)."""
    data, offsets = get_bytes_and_offsets(vocabulary.words)
    word_hashes = span_hashes(data, offsets[:-1], offsets[1:])[vocabulary.codes]
    text_ids = vocabulary.owners
    is_bigram = text_ids[:-1] == text_ids[1:]
    hashes = pa.array(
        np.append(word_hashes, hash_ngrams(word_hashes, 2)[is_bigram]).view(np.int64)
    )
    if grams is None:
        grams, gram_ids = factorize(hashes)
    else:
        gram_ids = np.asarray(pc.index_in(hashes, pa.array(grams)).fill_null(-1))
    matched = np.flatnonzero(gram_ids >= 0)
    packed_keys = np.unique(
        np.append(text_ids, text_ids[1:][is_bigram])[matched] << 32 | gram_ids[matched]
    )
    return *np.divmod(packed_keys, 1 << 32), np.asarray(grams)


def _length_norm_factors(vocabulary: Vocabulary) -> np.ndarray:
    return 1 / np.sqrt(1 + vocabulary.lengths / 100)
