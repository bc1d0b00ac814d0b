"""Tests for the source divergence audit and k-skybands against brute-force references."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rooftally.llm import divergence
from rooftally.llm.divergence import audit_sources, count_terms
from rooftally.llm.frames import scratch_tables
from rooftally.llm.skyband import Skyband, find_skyband_indices
from tests.llm.corpus import generate_text, with_conflicting_columns


def table(spark, rows):
    docs = spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).repartition(3)
    return with_conflicting_columns(docs).selectExpr(
        "*", "1 AS term", "2 AS value", "3 AS rank"
    )


def reference_audit(rows, min_documents, top_terms):
    term_counts = defaultdict(dict)
    doc_freq = Counter()
    for lang, source, text in ((value or "" for value in row) for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang].setdefault(source, Counter()).update(terms)
        doc_freq.update((lang, term) for term in set(terms))

    result = []
    for lang, sources in term_counts.items():
        vocab = [
            term
            for (term_lang, term), n in doc_freq.items()
            if term_lang == lang and n >= min_documents
        ]
        shares = {
            source: reference_term_shares(counts, vocab)
            for source, counts in sources.items()
        }
        q = reference_term_shares(sum(sources.values(), Counter()), vocab)
        for source, p in shares.items():
            pairs = {
                o: sum(abs(p[t] - shares[o][t]) for t in vocab)
                for o in sources
                if o != source
            }
            terms = {
                t: p[t] - q[t] for t in vocab if sources[source][t] and p[t] > q[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                result += [
                    (lang, source, part, *x, n + 1)
                    for n, x in enumerate(ranked[:limit])
                ]
    return sorted(result)


def reference_term_shares(counts, vocab):
    total = sum(counts[term] + 5 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}


def reference_skyband(high, low, k):
    dominator_counts = np.tril((high >= high[:, None]) & (low <= low[:, None]), -1).sum(
        axis=1
    )
    return np.flatnonzero(dominator_counts < k).tolist()


def run_audit(spark, rows, min_documents, top_terms, **options):
    docs = table(spark, rows)
    audit_df = audit_sources(
        docs, min_documents=min_documents, top_terms=top_terms, **options
    )
    return sorted(map(tuple, audit_df.collect()))


def test_audit_matches_hand_computed_values(spark):
    rows = [
        ("en", "a", "Cat cat,cat dog"),
        ("en", "b", "cat dog3dog once"),
        ("en", "c", "12 _"),
    ]
    # The smoothed shares of "cat" are 8/14, 6/13 and 5/10 by source, and 9/17 for the language.
    assert run_audit(spark, rows, 2, 50) == [
        ("en", "a", "pair", "b", 219780220, 1),
        ("en", "a", "pair", "c", 142857143, 2),
        ("en", "a", "term", "cat", 42016807, 1),
        ("en", "b", "pair", "a", 219780220, 1),
        ("en", "b", "pair", "c", 76923077, 2),
        ("en", "b", "term", "dog", 67873303, 1),
        ("en", "c", "pair", "a", 142857143, 1),
        ("en", "c", "pair", "b", 76923077, 2),
    ]


def test_audit_handles_skewed_source_across_many_tiles_and_merges(
    spark, many_partitions
):
    rng = random.Random(0)
    sources = ["big"] * 9 + [f"s{i}" for i in range(8)] + ["é"]
    rows = [
        (rng.choice("xy"), rng.choice(sources), generate_text(n, 60))
        for n in range(400)
    ]
    assert run_audit(
        spark, rows, 4, 3, strip_sources=3, merged_rows=20
    ) == reference_audit(rows, 4, 3)


def test_audit_handles_edge_cases_and_empty_input(spark):
    rows = [
        (None, None, "ÀB 😀￿ ￿ 😀 z\x00z"),
        ("", "", "Àb 😀 ￿"),
        ("", "other", "Àb Àb Àb Z"),
        ("", "other", "Àb Àb Àb Z"),
        ("", "silent", None),
        ("bare", "a", ""),
        ("bare", "b", "once"),
        ("alone", "a", "twice"),
        ("alone", "a", "twice"),
    ]
    assert run_audit(spark, rows, 2, 50) == reference_audit(rows, 2, 50)
    assert run_audit(spark, [], 2, 50) == []


def test_long_text_is_fully_counted_as_one_document(spark):
    rows = [("en", "a", "Ab, cdé " * 700_000 + "z" * 9000), ("en", "a", "ab")]
    term_counts = {
        row.term.decode(): row[3:] for row in count_terms(table(spark, rows)).collect()
    }
    assert term_counts == {"ab": (700_001, 2), "cdé": (700_000, 1), "z" * 9000: (1, 1)}


def test_smoothed_share_is_exact_beyond_64_bits(spark):
    count = 3 * 10**13 + 1
    total = 7 * 10**14
    vocab_size = 10**8
    df = spark.createDataFrame(
        [(count, total, vocab_size)], "count long, total long, terms long"
    )
    share = df.select(divergence._smoothed_share("count", "total", 5)).first()[0]
    assert share == 1 + 10**9 * (count + 5) // (total + 5 * vocab_size)


@pytest.mark.parametrize(
    "size, spread, k", [(0, 5, 3), (2, 5, 3), (900, 4, 7), (900, 10**12, 2)]
)
def test_skyband_selects_rows_with_fewer_than_k_dominators(size, spread, k):
    high, low = np.random.default_rng(size).integers(spread, size=(2, size))
    assert find_skyband_indices(high, low, k).tolist() == reference_skyband(
        high, low, k
    )


def test_merged_partition_skybands_match_global_skyband(spark):
    high, low = np.random.default_rng(0).integers(1000, size=(2, 4000))
    rows = [("g", f"{n:04d}", *map(int, pair)) for n, pair in enumerate(zip(high, low))]
    rows += [("level", f"{n:04d}", n, n) for n in range(700)]
    df = spark.createDataFrame(rows, "key string, name string, up long, down long")
    with scratch_tables(spark, "test") as store:
        skyband_df = Skyband(["key"], "up", "down", "name", 2).of(
            df.repartition(16), store, 200
        )
        actual = sorted((row.key, int(row.name)) for row in skyband_df.collect())
    assert [n for key, n in actual if key == "g"] == reference_skyband(high, low, 2)
    assert [n for key, n in actual if key == "level"] == list(range(700))
