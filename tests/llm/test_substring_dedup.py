"""Test substring deduplication against a brute-force sliding-window reference."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rooftally.llm import substring_dedup
from rooftally.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    deduplicate_texts_by_id,
    words_of,
)


def reference_substring_dedup(texts, window):
    seen = set()
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        removed = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, (len(words), len(removed), sorted(removed), deduplicated_text)


def assert_matches_brute_force(docs_df, texts, window, **options):
    actual = {
        doc_id: (
            n_words,
            n_removed,
            [pos for span in spans for pos in range(*span)],
            text,
        )
        for doc_id, n_words, n_removed, spans, text in collect_by_id(
            remove_repeated_passages(docs_df, window, **options)
        ).values()
    }
    assert actual == dict(reference_substring_dedup(texts, window))
    return actual


def test_keeps_first_occurrence_ignores_whitespace_and_detects_overlaps(spark):
    texts = ["a b c d", "x a\tb\n\nc y", "c b a", "z z z z z", "A b c"]
    actual = assert_matches_brute_force(
        documents(spark, texts), dict(enumerate(texts)), 3
    )
    assert [actual[n][3] for n in range(5)] == ["a b c d", "x y", "c b a", "z", "A b c"]


@pytest.mark.parametrize("bucket_strings", [60_000, 40])
def test_shared_passages_and_near_duplicates_with_and_without_minimizer_splitting(
    spark, bucket_strings
):
    passage = generate_text("shared", 55)
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 30)}" for n in range(60)
    ]
    texts += [
        replace_random_words(generate_text("copied", 300), n, n % 5) for n in range(40)
    ] + ["ha " * 500]
    docs_df = documents(spark, texts, 5)
    texts = dict(enumerate(texts))
    assert_matches_brute_force(docs_df, texts, 20, bucket_strings=bucket_strings)


@pytest.mark.parametrize("window", [1, 5, 12])
def test_distinguishes_permuted_windows_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    assert_matches_brute_force(documents(spark, texts), dict(enumerate(texts)), window)


@pytest.mark.parametrize(("window", "piece_bytes"), [(1, 30), (20, 9), (20, 400)])
def test_windows_and_spans_cross_chunk_boundaries(spark, window, piece_bytes):
    passage = generate_text("shared", 90, 7)
    texts = [
        f"{generate_text(n, 11 * n)} {passage}{' ' * 99 * n} {generate_text(-n, 30)}"
        for n in range(6)
    ]
    texts += [None, " " * 900, "ha " * 200, f"{passage} {'z' * 900} {passage}"]
    docs_df = documents(spark, texts)
    texts = dict(enumerate(texts))
    assert_matches_brute_force(docs_df, texts, window, piece_bytes=piece_bytes)


def test_peak_memory_is_bounded_for_long_text():
    passage = generate_text(0, 1000)
    splitter = substring_dedup._WindowSplitter(20, 4)
    text = " ".join([passage] * 4000).encode()
    batch = pa.record_batch({"doc_id": [1], "text": [text], "edges": [[1000, 2000]]})
    is_frequent = np.zeros(256, bool)
    tracemalloc.start()
    segment_batches = (
        splitter.stretches(*chunk, is_frequent) for chunk in splitter.in_pieces([batch])
    )
    n_windows = sum(
        np.sum(segments["windows"].to_numpy()) for segments in segment_batches
    )
    deduplicated = substring_dedup._remove_spans(batch, splitter.piece_bytes)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_windows == 4_000_000 - 19
    assert deduplicated["text"][0].as_py() == " ".join([passage] * 3999).encode()
    assert len(text) > 24 << 20 and peak_bytes < 2 * len(text) + (20 << 20)


def test_edge_case_rows(odd_docs):
    actual = assert_matches_brute_force(
        odd_docs, deduplicate_texts_by_id(EDGE_CASE_ROWS), 20
    )
    assert actual[8][:2] == (60, 60) and actual[1] == (0, 0, [], "")


def test_empty_input_and_texts_shorter_than_window(spark, no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
    assert_matches_brute_force(documents(spark, [None, "a b"]), {0: "", 1: "a b"}, 20)
