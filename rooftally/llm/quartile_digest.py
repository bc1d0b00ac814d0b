"""Whole-document similarity digests, based on the TLSH quartile scheme of Oliver et al. (2013).

Each five-byte sliding window yields six triplets, which are hashed into 128 buckets and counted. A
digest holds the log-scaled text length, the quartile ratios of the bucket counts, and a two-bit
quartile code per bucket: 35 bytes in total, encoded as 70 hex digits. Similar texts have the same
quartile code in most buckets.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    conv,
    least,
    lit,
    shiftright,
    substring,
    when,
)

from rooftally.llm.frames import text_bytes

NUM_BUCKETS = 128
_HEADER_BYTES = 3
DIGEST_DIGITS = 2 * (_HEADER_BYTES + NUM_BUCKETS // 4)
# Backward offsets of a triplet's second and third bytes, relative to its first.
TRIPLET_OFFSETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
# One odd multiplier per triplet pattern; the top bits of the product are the bucket index.
HASH_MULTIPLIERS = (
    0x9E3779B1,
    0x85EBCA77,
    0xC2B2AE3D,
    0x27D4EB2F,
    0x165667B1,
    0xD3A2646D,
)
# The length code increases by one per 10% of growth, and ratios are quantized to 32 steps.
_LENGTH_STEP, _RATIO_STEPS = 1.1, 32
# Opposite quartiles count double, so the bodies of unrelated digests differ by about 208.
_OPPOSITE_QUARTILE_PENALTY = 6
_MAX_LENGTH_PENALTY, _MAX_RATIO_PENALTY = 24, 8
MAX_DIFFERENCE = 320
_BLOCK_BYTES = 1 << 16


def compute_bucket_counts(text: bytes) -> np.ndarray:
    """Count triplets per bucket, left-padding with four zero bytes so every byte ends a window."""
    padded = np.frombuffer(bytes(4) + text, np.uint8)
    second_offsets, third_offsets = np.array(TRIPLET_OFFSETS).T
    multipliers = np.array(HASH_MULTIPLIERS, np.uint32)[:, None]
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for start in range(0, len(text), _BLOCK_BYTES):
        block = padded[start : start + _BLOCK_BYTES + 4].astype(np.uint32)
        lagged = np.lib.stride_tricks.sliding_window_view(block, len(block) - 4)[::-1]
        hashes = lagged[third_offsets]
        hashes <<= 8
        hashes |= lagged[second_offsets]
        hashes <<= 8
        hashes |= lagged[0]
        hashes *= multipliers
        hashes >>= 25
        counts += np.bincount(hashes.ravel(), minlength=NUM_BUCKETS)
    return counts


def compute_digest(text: bytes) -> str:
    """Compute the hex digest of a single text. Empty text gives an all-zero digest."""
    counts = compute_bucket_counts(text)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    q1, q2, q3 = quartiles.tolist()
    length_code = min(int(math.log(len(text) + 1, _LENGTH_STEP)), 255)
    ratios = [_RATIO_STEPS * quartile // max(q3, 1) for quartile in (q1, q2)]
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4)
    return (
        bytes([length_code, *ratios])
        + (codes @ [64, 16, 4, 1]).astype(np.uint8).tobytes()
    ).hex()


def digest(text: Column) -> Column:
    """Return a column with the digest of the full text, of any length. Null is treated as empty."""

    @arrow_udf("string")
    def quartile_digest(texts: pa.Array) -> pa.Array:
        return pa.array([compute_digest(text.as_py()) for text in texts], pa.string())

    return quartile_digest(text_bytes(text))


def digest_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, without a shuffle.

    Identical texts have identical fingerprints, and null text is treated as empty. Rows are
    processed independently, so duplicates and rows with a null ``doc_id`` are preserved. Empty
    input gives empty output. Other columns are not read.
    """
    return docs.select("doc_id", digest(col("text")).alias("fingerprint"))


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 if equal up to ``MAX_DIFFERENCE``.

    Sums the capped differences in length code and quartile ratios, and the distance between each
    bucket's two quartile codes. Returns null if either digest is null.
    """
    max_penalties = (_MAX_LENGTH_PENALTY, _MAX_RATIO_PENALTY, _MAX_RATIO_PENALTY)
    total = sum(
        least(
            F.abs(_parse_hex(left, 2 * i, 2) - _parse_hex(right, 2 * i, 2)),
            lit(max_penalty),
        )
        for i, max_penalty in enumerate(max_penalties)
    )
    for start in range(2 * _HEADER_BYTES, DIGEST_DIGITS, 14):
        total += _bucket_distance(
            _parse_hex(left, start, 14), _parse_hex(right, start, 14)
        )
    capped = least(total, lit(MAX_DIFFERENCE)).cast("int")
    return when(left.isNotNull() & right.isNotNull(), capped)


def digest_similarity(left: Column, right: Column) -> Column:
    """Normalize ``difference`` to a similarity in [0, 1], where equal digests score 1."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def _parse_hex(hex_string: Column, start: int, n_digits: int) -> Column:
    return conv(substring(hex_string, start + 1, n_digits), 16, 10).cast("long")


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the distances between corresponding two-bit codes packed into two integers."""

    def mask_low_bits(codes: Column) -> Column:
        return codes.bitwiseAND(0x5555555555555555)

    diff_bits = left.bitwiseXOR(right)
    low_diff = mask_low_bits(diff_bits)
    high_diff = mask_low_bits(shiftright(diff_bits, 1))
    # If both bits differ, the codes are 1 and 2 when a code's own bits are unequal, else 0 and 3.
    both_diff = low_diff.bitwiseAND(high_diff)
    adjacent = both_diff.bitwiseAND(left.bitwiseXOR(shiftright(left, 1)))
    return (
        bit_count(low_diff)
        + 2 * bit_count(high_diff)
        + (_OPPOSITE_QUARTILE_PENALTY - 3) * bit_count(both_diff)
        - (_OPPOSITE_QUARTILE_PENALTY - 1) * bit_count(adjacent)
    )
