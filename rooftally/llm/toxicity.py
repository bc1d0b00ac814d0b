"""Toxicity scoring with weak supervision.

1. Predictive words and stems from any labelled documents extend the voters (labelling functions).
2. Every voter is applied to every document in the corpus.
3. A generative label model estimates the voters' accuracies and correlations from the votes, and
   assigns each unlabelled document a probability of being toxic.
4. A linear classifier is trained on these soft labels. It can use any word or bigram as a feature,
   so it generalises through co-occurrence to terms that no voter covers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    ln,
    make_valid_utf8,
    when,
    xxhash64,
)

from rooftally.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from rooftally.llm.frames import (
    Materializer,
    deduplicate_by_key,
    limit_arrow_batch_size,
    scratch_tables,
    text_bytes,
)
from rooftally.llm.label_model import LabelModel, fit_label_model
from rooftally.llm.toxicity_classifier import Classifier, fit_classifier
from rooftally.llm.toxicity_voters import STEM_LENGTHS, Vocabulary, Voters
from rooftally.llm.words import (
    hash_ngrams,
    split_batches,
    iter_batch_slices,
    split_words,
)

# The lexicons and the classifier are each fitted on at most this many rows, sampled by hash.
MAX_TRAINING_ROWS = 50_000
# Minimum fraction of a predictive term's occurrences that are in toxic documents. The fraction in
# clean documents must also be at most half the base rate across all words.
_MIN_PRECISION = 0.8
# Rows whose five-word shingles share a MinHash under any of these multipliers are near-duplicates.
# Only one is used for training, or every rare word in a much-copied text would look predictive.
_MINHASH_MULTIPLIERS = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the voters and label model that produced its training labels."""

    classifier: Classifier
    voters: Voters
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return a 0-1 score based only on the full text. Null text scores low, like empty text."""
        classifier = self.classifier

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for rows in iter_batch_slices(texts):
                scores[rows] = classifier.scores(texts[rows])
            return pa.array(scores)

        return toxicity(_to_valid_utf8_bytes(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` of ``docs`` and optional ``labels`` (``doc_id, toxic``).

    ``doc_id`` is used only to join labels and sample training rows. Null labels are ignored, and
    conflicting labels resolve to toxic. Rows with a null ``doc_id`` are excluded from training and
    the rest are deduplicated by ``doc_id`` (see ``deduplicate_by_key``), though ``score`` accepts
    any row. Null text is treated as empty. With no rows or no labels, the model relies on the seed
    lexicons. Other columns are not read.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = deduplicate_by_key(docs.select("doc_id", "text"))
    texts = texts.select(
        col("doc_id").cast("long"), _to_valid_utf8_bytes(col("text")).alias("text")
    )
    if labels is None:
        labels = texts.select("doc_id", lit(0).alias("toxic")).limit(0)
    is_toxic = F.max(col("toxic").cast("int") != 0).cast("double")
    labels = labels.groupBy("doc_id").agg(is_toxic.alias("label")).dropna()
    labels = labels.join(texts.select("doc_id"), "doc_id")

    with scratch_tables(docs.sparkSession, "toxicity") as materialize:
        gold_labels = _sample_training_rows(
            texts, labels, max_training_rows, materialize
        )
        voters = Voters.with_learnt_terms(
            _select_predictive_terms(texts.join(gold_labels, "doc_id"), materialize)
        )
        label_model, weak_labels = _generate_weak_labels(
            texts, gold_labels, voters, materialize
        )
        sampled_labels = _sample_training_rows(
            texts, weak_labels, max_training_rows, materialize
        )
        training_df = materialize(texts.join(sampled_labels, "doc_id"))
        terms = sorted(
            {*voters.terms, *_select_predictive_terms(training_df, materialize)}
        )
        return ToxicityModel(fit_classifier(training_df, terms), voters, label_model)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, preserving all columns."""
    return docs.filter(model.score(col("text")) < threshold)


def _to_valid_utf8_bytes(text: Column) -> Column:
    return text_bytes(make_valid_utf8(text.cast("string")))


def _generate_weak_labels(
    texts: DataFrame, gold_labels: DataFrame, voters: Voters, materialize: Materializer
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with each document's gold or else posterior ``label``."""

    def apply_voters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "votes": voters.vote(batch["text"])}
            )

    votes = texts.mapInArrow(apply_voters, "doc_id long, votes long")
    votes = materialize(votes.join(gold_labels, "doc_id", "left"))
    # Safe to collect: n voters produce at most 2 ** n distinct vote patterns.
    count_exprs = [count("*"), *(count_if(col("label") == label) for label in (0, 1))]
    patterns, counts, *gold_counts = (
        votes.groupBy("votes").agg(*count_exprs).toArrow().sort_by("votes")
    )
    vote_matrix = voters.unpack(patterns)
    model = fit_label_model(
        vote_matrix, np.asarray(counts), np.column_stack(gold_counts)
    )

    posteriors = pa.table(
        {"votes": patterns, "posterior": model.posterior(vote_matrix)}
    )
    scored = votes.join(
        broadcast(texts.sparkSession.createDataFrame(posteriors)), "votes"
    )
    return model, scored.select("doc_id", coalesce("label", "posterior").alias("label"))


def _sample_training_rows(
    texts: DataFrame, labels: DataFrame, limit: int, materialize: Materializer
) -> DataFrame:
    """Sample up to ``limit`` rows of ``labels``, drop near-duplicates and add a broadcast hint."""

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            counts = np.diff(words.firsts) - _SHINGLE_WORDS + 1
            rows = np.flatnonzero(counts > 0)
            shingles = hash_ngrams(words.hashes(), _SHINGLE_WORDS)
            shingles = shingles[concat_ranges(words.firsts[rows], counts[rows])]
            for multiplier in _MINHASH_MULTIPLIERS:
                hashes = (shingles * np.uint64(multiplier)).view(np.int64)
                minhashes = np.minimum.reduceat(
                    hashes, lengths_to_offsets(counts[rows])[:-1]
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(rows), "family": minhashes}
                )

    sampled_labels = materialize(
        labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    sampled_texts = texts.join(broadcast(sampled_labels), "doc_id", "left_semi")
    minhash_groups = sampled_texts.mapInArrow(
        compute_minhashes, "doc_id long, family long"
    ).groupBy("family")
    duplicate_ids = array_remove(collect_list("doc_id"), F.min("doc_id"))
    duplicates = minhash_groups.agg(duplicate_ids.alias("later")).select(
        explode("later").alias("doc_id")
    )
    return broadcast(
        materialize(sampled_labels.join(broadcast(duplicates), "doc_id", "left_anti"))
    )


def _select_predictive_terms(
    labelled: DataFrame, materialize: Materializer
) -> list[str]:
    """Return words and stems significantly associated with toxicity, allowing for multiple tests."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, codes, doc_idx, _ = Vocabulary.of(batch["text"])
            doc_word_pairs = np.sort(doc_idx << 32 | codes)
            row, code = np.divmod(
                doc_word_pairs[run_start_mask(doc_word_pairs)], 1 << 32
            )
            # Scale labels to integer thousandths so that sums don't depend on aggregation order.
            labels = np.round(1000 * np.asarray(batch["label"]))
            toxic = np.bincount(code, labels[row], len(words)).astype(np.int64)
            yield pa.record_batch(
                {
                    "word": words,
                    "uses": np.bincount(code, None, len(words)),
                    "toxic": toxic,
                }
            )

    sum_exprs = [F.sum(name).alias(name) for name in ("uses", "toxic")]
    word_counts = labelled.mapInArrow(count_words, "word string, uses long, toxic long")
    word_counts = materialize(
        word_counts.filter("uses > 0").groupBy("word").agg(*sum_exprs)
    )
    n_words, total_uses, total_toxic = word_counts.agg(count("*"), *sum_exprs).first()
    if total_toxic in (None, 0, 1000 * (total_uses or 0)):
        return []
    base_rate = total_toxic / 1000 / total_uses

    stems = (
        when(F.length("word") >= length, concat(left("word", lit(length)), lit("*")))
        for length in STEM_LENGTHS
    )
    terms = word_counts.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    )
    precision = col("toxic") / 1000 / col("uses")
    log_likelihood_ratio = col("uses") * sum(
        coalesce(observed * ln(observed / expected), lit(0.0))
        for observed, expected in (
            (precision, base_rate),
            (1 - precision, 1 - base_rate),
        )
    )
    is_high_precision = precision >= max(_MIN_PRECISION, (1 + base_rate) / 2)
    term_counts = terms.groupBy("term").agg(*sum_exprs)
    predictive_terms = term_counts.filter(
        is_high_precision & (log_likelihood_ratio >= math.log(n_words + 1))
    )
    return sorted(row.term for row in predictive_terms.collect())
