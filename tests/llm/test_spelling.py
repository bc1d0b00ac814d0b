"""Test spelling variant grouping against a brute-force reference, using synthetic misspellings."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import spelling
from rooftally.llm.frames import scratch_tables
from rooftally.llm.letter_tree import KdTree, WordIndex
from rooftally.llm.spelling import group_variants, extract_words
from tests.llm.corpus import documents, with_conflicting_columns


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletion_positions = range(len(longer) if len(longer) == len(shorter) + 1 else 0)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in deletion_positions)


def reference_variants(counts, min_length=6, min_count=5):
    vocab = {
        word: c
        for word, c in counts.items()
        if len(word) >= min_length and c >= min_count
    }
    neighbors = {
        word: [other for other in vocab if is_one_edit_apart(word, other)]
        for word in vocab
    }
    top_neighbor = {
        word: min(others, key=lambda w: (-vocab[w], w))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if vocab[form] >= 5 * vocab[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            w,
            forms.get(w),
            find_root(w),
            vocab[w],
            len(neighbors[w]),
            vocab.get(forms.get(w)),
        )
        for w in vocab
    )


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.selectExpr(
        "explode(array_repeat(word, n)) AS word", "n", "'extra' AS form"
    )


def collect_variants(df, **options):
    return sorted(map(tuple, group_variants(df, **options).collect()))


def make_random_vocabulary(size):
    rng = random.Random(size)
    words = ("".join(rng.choices("abcáé😀", k=rng.randint(4, 7))) for _ in range(size))
    return {word: rng.choice([4, 5, 5, 6, 25, 30, 125]) for word in words}


def test_forms_tie_breaks_and_roots_match_hand_computed_values(spark):
    counts = {"colour": 125, "colours": 25, "colourss": 5, "dolour": 125, "xolour": 25}
    counts |= {"colout": 26, "coluor": 5, "colouq": 4, "color": 999, "": 9, None: 9}
    assert collect_variants(make_occurrences_df(spark, counts)) == [
        ("colour", None, "colour", 125, 4, None),
        ("colours", "colour", "colour", 25, 2, 125),
        ("colourss", "colours", "colour", 5, 1, 25),
        ("colout", None, "colout", 26, 1, None),
        ("coluor", None, "coluor", 5, 0, None),
        ("dolour", None, "dolour", 125, 2, None),
        ("xolour", "colour", "colour", 25, 2, 125),
    ]


def test_deep_tree_does_not_drop_or_duplicate_pairs_across_cells(
    spark, many_partitions
):
    counts = make_random_vocabulary(1500)
    actual = collect_variants(
        make_occurrences_df(spark, counts), min_length=4, cell_letters=128
    )
    assert actual == reference_variants(counts, min_length=4)
    assert any(form not in (None, root) for _, form, root, *_ in actual)


def test_cell_size_and_search_fan_out_are_bounded(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(6000)}
    counts_df = spark.createDataFrame(
        [(word, 5) for word in words], "word string, n long"
    )
    with scratch_tables(spark, "test") as store:
        assignments = (
            spelling._assign_cells(counts_df, 8 * 100, store)
            .filter("length = 8")
            .collect()
        )
    cell_sizes = Counter(row.cell for row in assignments if row.is_at_home)
    assert cell_sizes.total() == len(words) and max(cell_sizes.values()) <= 100
    assert len(assignments) < len(words) * len(cell_sizes) / 6


def test_oversized_anagram_group_is_split_into_blocks(spark):
    counts = {"".join(letters): 5 for letters in itertools.permutations("abcdef")}
    counts |= {"abcdeg": 50, "abcdefg": 500, "fedcbaa": 30}
    assert collect_variants(
        make_occurrences_df(spark, counts), cell_letters=600
    ) == reference_variants(counts)


@settings(deadline=None)
@given(
    st.sets(st.text("abá", min_size=1, max_size=5), min_size=1),
    st.sampled_from([0, 130]),
)
def test_word_index_returns_each_neighbor_once(words, padding):
    words = sorted("a" * padding + word for word in words)
    indexed_words = [word for word in words if len(word) == len(words[-1])]
    actual = [
        (words[query_idx], indexed_words[match_idx])
        for pairs in WordIndex(pa.array(indexed_words)).near(pa.array(words))
        for query_idx, match_idx in zip(*pairs)
    ]
    pairs = itertools.product(words, indexed_words)
    assert sorted(actual) == [
        (a, b) for a, b in pairs if len(a) <= len(b) and is_one_edit_apart(a, b)
    ]


@pytest.mark.parametrize("lowered", [0, 1])
def test_range_search_matches_linear_scan(lowered):
    rng = np.random.default_rng(lowered)
    points = np.unique(rng.poisson(0.8, (3000, 8)).astype(np.int8), axis=0)
    queries = rng.poisson(0.8, (200, 8)).astype(np.int8)
    deltas = points[None] - queries[:, None]
    expected = (deltas.clip(min=0).sum(axis=2) <= 1) & (
        (-deltas).clip(min=0).sum(axis=2) <= lowered
    )
    assert sorted(zip(*KdTree(points).within(queries, 1, lowered))) == list(
        zip(*expected.nonzero())
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs_df = documents(
        spark, [(1, "ÀBc×÷ÿ Ābc3DE_f"), (None, "ab"), (3, None), (4, "")]
    )
    actual = Counter(map(tuple, extract_words(docs_df, 2).collect()))
    assert actual == Counter([(1, "Àbc×÷ÿ"), (1, "bc"), (1, "de"), (None, "ab")])


def test_edge_case_documents(spark, no_docs):
    long_word = "ab" * 2500
    long_text = "Marble marbles " * 100_000 + f"{long_word} " * 25
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(None, f"marbl€ garble {long_word}c")] * 5,
    ]
    words_df = extract_words(with_conflicting_columns(documents(spark, rows)), 6)
    counts = Counter(
        w for _, text in rows for w in re.findall("[a-z]+", (text or "").lower())
    )
    assert collect_variants(words_df) == reference_variants(counts)
    assert collect_variants(extract_words(no_docs)) == []
