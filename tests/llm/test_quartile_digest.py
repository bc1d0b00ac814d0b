"""Tests for quartile digests and the distance between them."""

import math
from collections import Counter
from statistics import mean

from pyspark.sql.functions import col, lit

from rooftally.llm.quartile_digest import (
    HASH_MULTIPLIERS,
    TRIPLET_OFFSETS,
    difference,
    digest,
    digest_documents,
    compute_digest,
    digest_similarity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, replace_random_words, generate_text


def reference_digest(text):
    data, counts = bytes(4) + text.encode(), [0] * 128
    for pos in range(4, len(data)):
        for (second_offset, third_offset), multiplier in zip(
            TRIPLET_OFFSETS, HASH_MULTIPLIERS
        ):
            triplet = (
                data[pos]
                | data[pos - second_offset] << 8
                | data[pos - third_offset] << 16
            )
            counts[triplet * multiplier % 2**32 >> 25] += 1
    quartiles = [sorted(counts)[index] for index in (31, 63, 95)]
    ratios = [32 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return (
        bytes([int(math.log(len(data) - 3, 1.1)), *ratios]).hex()
        + f"{int(codes, 4):064x}"
    )


def reference_distance(left, right):
    left, right = bytes.fromhex(left), bytes.fromhex(right)
    total = sum(min(abs(a - b), limit) for a, b, limit in zip(left, right, (24, 8, 8)))
    for a, b in zip(left[3:], right[3:]):
        total += sum(
            (0, 1, 2, 6)[abs((a >> s & 3) - (b >> s & 3))] for s in (0, 2, 4, 6)
        )
    return min(total, 320)


def test_digest_matches_bytewise_reference():
    for text in [
        "",
        "a",
        "abcd",
        "é😀",
        "z" * 300,
        generate_text(1, 40),
        generate_text(2, 12_000),
    ]:
        assert compute_digest(text.encode()) == reference_digest(text)
    assert compute_digest(b"") == "0" * 70


def test_distance_matches_per_bucket_reference(spark):
    digests = [reference_digest(generate_text(n, 4**n)) for n in range(6)] + [
        "0" * 70,
        "f" * 70,
    ]
    pairs = spark.createDataFrame(
        [(a, b) for a in digests for b in digests], "a string, b string"
    )
    for a, b, actual in pairs.select("*", difference(col("a"), col("b"))).collect():
        assert actual == reference_distance(a, b)
    assert (
        pairs.select(digest_similarity(col("a"), lit(None).cast("string"))).first()[0]
        is None
    )


def test_similarity_decreases_as_more_text_changes(spark):
    rows = [
        (kind, generate_text(n, 600), variant)
        for n in range(20)
        for kind, variant in enumerate(
            [
                generate_text(n, 600),
                replace_random_words(generate_text(n, 600), n, 6),
                generate_text(n, 400),
                generate_text(n + 99, 600),
            ]
        )
    ]
    pairs = spark.createDataFrame(rows, "kind int, a string, b string")
    scores = pairs.select(
        "kind", digest_similarity(digest(col("a")), digest(col("b")))
    ).collect()
    identical, edited, truncated, unrelated = (
        mean(s for k, s in scores if k == kind) for kind in range(4)
    )
    assert 1 == identical > edited > truncated > unrelated > 0


def test_digest_covers_full_text_of_edge_case_rows(odd_docs, no_docs):
    expected = Counter(
        (row[0], compute_digest((row[1] or "").encode())) for row in EDGE_CASE_ROWS
    )
    assert Counter(map(tuple, digest_documents(odd_docs).collect())) == expected
    assert digest_documents(no_docs).collect() == []
