"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random
from fractions import Fraction

import pytest

from rooftally.llm import line_dedup, line_filters
from rooftally.llm.line_dedup import dedupe_lines, drop_duplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_random_words,
    deduplicate_texts_by_id,
    words_of,
)


def reference_line_removals(texts, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, removed = [], {}
    for doc_id, text in texts.items():
        removed[doc_id] = []
        for line_index, words in enumerate(
            set(words_of(line)) for line in text.split("\n")
        ):
            if words and any(
                len(words & prev) * denominator >= numerator * len(words | prev)
                for prev in seen
            ):
                removed[doc_id].append(line_index)
            seen.append(words)
    return removed


def assert_matches_brute_force(spark, texts, threshold=0.8, **options):
    actual = collect_by_id(dedupe_lines(documents(spark, texts), threshold, **options))
    removals = reference_line_removals(dict(enumerate(texts)), threshold)
    assert {doc_id: row.removed_lines for doc_id, row in actual.items()} == removals
    for doc_id, text in enumerate(texts):
        expected_lines = [
            line for n, line in enumerate(text.split("\n")) if n not in removals[doc_id]
        ]
        assert actual[doc_id].text == "\n".join(expected_lines)
    return removals


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = ["a b c d\n\nx y z", "d c b a e\n\nx y z w", "a b c d e f\nq\n q\tq \r\nQ"]
    assert assert_matches_brute_force(spark, texts) == {0: [], 1: [0], 2: [0, 2]}


@pytest.mark.parametrize("threshold, cell_lines", [(0.8, 512), (0.8, 6), (0.5, 40)])
def test_dedup_matches_brute_force_with_small_vocabulary(
    spark, many_partitions, threshold, cell_lines
):
    rng = random.Random(cell_lines)
    lines = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(0, 11))) for _ in range(900)
    ]
    texts = ["\n".join(lines[start : start + 9]) for start in range(0, 900, 9)]
    assert_matches_brute_force(spark, texts, threshold, cell_lines=cell_lines)


def test_near_duplicates_at_threshold_and_bitmap_width_boundaries(spark):
    sizes = (20, 64, 66, 130, 520, 4200)
    base_lines = [" ".join(f"w{size}.{n}" for n in range(size)) for size in sizes]
    texts = [
        "\n".join(
            replace_random_words(
                line.rsplit(" ", n % 5 * size // 50)[0], n, size * (4 + n % 6) // 100
            )
            for line, size in zip(base_lines, sizes)
        )
        for n in range(60)
    ]
    removals = assert_matches_brute_force(spark, texts, cell_lines=16)
    assert 40 < sum(map(len, removals.values())) < 340


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    assert assert_matches_brute_force(spark, ["id 6363971", "id 6070784"]) == {
        0: [],
        1: [],
    }

    original_hashes = line_filters.span_hashes
    monkeypatch.setattr(
        line_filters, "span_hashes", lambda *spans: original_hashes(*spans) & 7
    )
    rng = random.Random(0)
    lines = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 11))) for _ in range(400)
    ]
    removals = assert_matches_brute_force(spark, lines, cell_lines=20)
    assert 50 < sum(map(len, removals.values())) < 350


def test_shuffle_size_scales_near_linearly_when_all_words_are_frequent(
    spark, monkeypatch
):
    shuffle_sizes = []
    original_parcels = line_dedup._parcels

    def record_shuffle_size(entries, size):
        shuffle_sizes[-1] += size
        return original_parcels(entries, size)

    monkeypatch.setattr(line_dedup, "_parcels", record_shuffle_size)
    rng = random.Random(1)
    vocab = [f"w{n}" for n in range(300)]
    for count in (5_000, 20_000):
        lines = [rng.sample(vocab, 10) for _ in range(count)]
        lines += [[*line[1:], "other"] for line in lines[:50]]
        shuffle_sizes.append(0)
        deduped_df = dedupe_lines(documents(spark, map(" ".join, lines)), cell_lines=32)
        assert collect_by_id(deduped_df.filter("text = ''")).keys() == set(
            range(count, count + 50)
        )
    assert shuffle_sizes[1] < 6 * shuffle_sizes[0]


def test_dedup_handles_edge_case_rows(odd_docs):
    actual = collect_by_id(dedupe_lines(odd_docs))
    expected = deduplicate_texts_by_id(EDGE_CASE_ROWS) | {1: None, 8: ""}
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert (actual[1].n_lines, actual[2].n_lines, actual[8].removed_lines) == (
        0,
        1,
        [0, 1, 2, 3, 4],
    )

    deduped_df = drop_duplicate_lines(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_by_id(deduped_df).keys() == expected.keys() - {8}


def test_dedup_handles_empty_input(no_docs):
    assert dedupe_lines(no_docs).collect() == []
