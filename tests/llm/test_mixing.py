"""Tests for mixing sources according to target weights."""

import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, when

from rooftally.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    deduplicate_texts_by_id,
    words_of,
)


def make_corpus(spark, documents_per_source, words_per_doc=10, partitions=3):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    rows = [
        (doc_id, generate_text(doc_id, words_per_doc), source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(spark, rows, partitions)


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(
    spark, many_partitions
):
    # Weights follow code point order: Z=3, a=1, é=2, null=3. Capping Z at 100 of the 1,500 words
    # raises null's share from 500 to 700, above its cap of 600; a and é split the remaining 800.
    docs = make_corpus(spark, {"a": 35, "é": 30, None: 30, "Z": 5})
    plan = plan_mix(docs, (3, 1, 2), budget_share=1.5, max_epochs=2).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"Z": 100, None: 600, "a": 800 / 3, "é": 1600 / 3})
    assert Counter((row.source, row.copies) for row in plan) == {
        ("Z", 2): 5,
        (None, 2): 30,
        ("a", 1): 27,
        ("a", 0): 8,
        ("é", 2): 23,
        ("é", 1): 7,
    }
    assert all(row.taken == 10 * row.copies for row in plan)


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_corpus(spark, {"a": 10, "b": 10, None: 10})
    plan = plan_mix(docs, {"a": 2, None: 1}).collect()
    assert {(row.source, row.copies) for row in plan} == {("a", 2), ("b", 0), (None, 1)}


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    plan = plan_mix(
        make_corpus(spark, {"a": 3, "b": 9}), (1,), budget_share=9, max_epochs=2
    )
    assert {row.copies for row in plan.collect()} == {2}


def test_sampling_rate_is_proportional_to_quality(spark):
    quality = when(col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    plan = plan_mix(
        make_corpus(spark, {"a": 8000}, 1), (1,), budget_share=0.05, quality=quality
    )
    sample_counts = Counter(
        row.doc_id % 2 for row in plan.filter("copies = 1").collect()
    )
    assert sample_counts.total() == 400
    assert 3 < sample_counts[0] / sample_counts[1] < 5


def test_sampled_documents_match_reference_sampler(spark, many_partitions):
    rows = [(n, generate_text(n, 1 + n * n % 41), "ab"[n % 5 == 0]) for n in range(300)]
    quality = 1 + col("doc_id") % 7
    plan = collect_by_id(
        plan_mix(documents(spark, rows), (3, 2), budget_share=0.9, quality=quality)
    )

    def sampling_key(doc_id):
        seed_hash = xxhash.xxh64_intdigest(bytes(4), 42)
        bits = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), seed_hash) >> 12
        return -math.log((bits + 0.5) / 2**52) / (1 + doc_id % 7)

    total_words = sum(len(words_of(text)) for _, text, _ in rows)
    for source, share in (("a", 0.6), ("b", 0.4)):
        sizes = {
            n: len(words_of(text))
            for n, text, doc_source in rows
            if doc_source == source
        }
        epochs, remaining_budget = divmod(
            0.9 * total_words * share, sum(sizes.values())
        )
        for doc_id in sorted(sizes, key=sampling_key):
            assert plan[doc_id].copies == epochs + (
                sizes[doc_id] / 2 < remaining_budget
            )
            remaining_budget -= sizes[doc_id]


def test_sampling_depends_on_seed_but_not_partitioning(spark, many_partitions):
    def get_copy_counts(partitions, seed):
        docs = make_corpus(spark, {"a": 200, "b": 20}, partitions=partitions)
        plan = plan_mix(docs, (5, 1), budget_share=0.5, seed=seed)
        return {row.doc_id: row.copies for row in plan.collect()}

    assert get_copy_counts(1, 0) == get_copy_counts(7, 0) != get_copy_counts(7, 1)


def test_mix_counts_all_words_and_preserves_columns_for_edge_case_rows(odd_docs):
    plan = plan_mix(odd_docs, (3, 1, 2), budget_share=1.5, max_epochs=2)
    rows = collect_by_id(plan)
    sizes = {
        doc_id: len(words_of(text))
        for doc_id, text in deduplicate_texts_by_id(EDGE_CASE_ROWS).items()
    }
    assert {doc_id: row.size for doc_id, row in rows.items()} == sizes
    assert all(row.taken <= 2 * row.size for row in rows.values())

    mixed_df = apply_mix(odd_docs, plan)
    assert mixed_df.columns == odd_docs.columns
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert copy_counts == Counter({doc_id: row.copies for doc_id, row in rows.items()})


def test_mix_handles_empty_input_and_blank_documents(spark, no_docs):
    assert plan_mix(no_docs, (1,)).collect() == []
    blank_plan = plan_mix(documents(spark, [None, " "]), (1,)).collect()
    assert [(row.target, row.taken) for row in blank_plan] == [(0, 0), (0, 0)]


def test_mix_rejects_negative_weights(no_docs):
    with pytest.raises(ValueError):
        plan_mix(no_docs, (1, -1))
