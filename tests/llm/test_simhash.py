"""Tests for SimHash fingerprints, covering masks and near-duplicate grouping."""

import random
from itertools import combinations

import pytest
import xxhash

from rooftally.llm.components import EDGE_SCHEMA, find_connected_components
from rooftally.llm.frames import scratch_tables
from rooftally.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    assign_component_ids,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    deduplicate_texts_by_id,
    words_of,
)


def reference_fingerprint(text):
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_groups(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def assert_matches_brute_force(docs_df, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_groups(fingerprints, 2)
    actual = collect_by_id(near_duplicate_groups(docs_df))
    assert {doc_id: tuple(row)[1:] for doc_id, row in actual.items()} == {
        doc_id: (f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    }
    return groups


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_flips_within_radius_leave_at_least_one_mask_unaffected(radius):
    masks = covering_masks(2**64 - 1, radius)
    for bits in combinations(range(64), radius):
        flipped_bits = sum(1 << bit for bit in bits)
        assert any(not mask & flipped_bits for mask in masks)


def test_groups_match_brute_force(spark, many_partitions):
    texts = [
        replace_random_words(generate_text(n % 6, 900), n, n % 4) for n in range(90)
    ] + ["A b", "a B", "é", "É"]
    groups = assert_matches_brute_force(documents(spark, texts), dict(enumerate(texts)))
    assert 8 < len(set(groups.values())) < 60


@pytest.mark.parametrize("radius", [1, 2])
def test_splitting_oversized_buckets_preserves_components(
    spark, many_partitions, radius
):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64) | 1 << 63
    varying_bits = rng.sample(range(64), 22)
    fingerprints = {
        n: base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(1, 6)))
        for n in range(400)
    }
    rows = [(n, bits - (bits >> 63 << 64)) for n, bits in fingerprints.items()]
    components_df = assign_component_ids(
        spark.createDataFrame(rows, "doc_id long, bits long"), radius, 3
    )
    actual = {
        doc_id: row.component_id for doc_id, row in collect_by_id(components_df).items()
    }
    assert actual == reference_groups(fingerprints, radius)


def test_shuffled_path_and_star_graphs_each_form_one_component(spark, many_partitions):
    path_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = {n: 0 for n in range(1, 300)} | {
        n: 1000 for n in [*range(1001, 1200), 2000]
    }
    with scratch_tables(spark, "test") as store:
        assert dict(find_connected_components(edges_df, store).collect()) == expected


def test_edge_case_rows(odd_docs):
    groups = assert_matches_brute_force(
        odd_docs, deduplicate_texts_by_id(EDGE_CASE_ROWS)
    )
    assert groups[1] == groups[2] == groups[3] == 1 and groups[8] == -5
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_by_id(deduplicated_df.select("doc_id")).keys() == set(
        groups.values()
    )


def test_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
