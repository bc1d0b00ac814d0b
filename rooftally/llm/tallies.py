"""Approximate corpus-wide counts of hashed keys, stored in a fixed-size table.

The top bits of a key's hash select its slot, so a slot's count is an upper bound for every key in
it, capped at the uint32 maximum. Unlike a full vocabulary, the table is small enough to broadcast.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

MAX_BITS = 25
# The table is split into this many stripes, which are summed in parallel.
_NUM_STRIPES = 256


def count_hashes(
    df: DataFrame, hash_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int
) -> np.ndarray:
    """Count the hashes that ``hash_fn`` yields for ``df`` in a table of ``2 ** bits`` slots."""
    if not 8 <= bits <= MAX_BITS:
        raise ValueError(f"A count table has between 8 and {MAX_BITS} bits")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        for hashes in chain.from_iterable(map(hash_fn, batches)):
            np.add.at(counts, _slots(hashes, bits), np.uint32(1))
        if counts.any():
            stripes = [
                _compress_counts(stripe) for stripe in counts.reshape(_NUM_STRIPES, -1)
            ]
            yield pa.record_batch({"strip": np.arange(_NUM_STRIPES), "counts": stripes})

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _decompress_counts(stripe.as_py())
            for batch in batches
            for stripe in batch["counts"]
        )
        counts = _compress_counts(total.clip(max=np.iinfo(np.uint32).max))
        yield pa.record_batch({"strip": [key[0].as_py()], "counts": [counts]})

    schema = "strip long, counts binary"
    table = np.zeros((_NUM_STRIPES, (1 << bits) // _NUM_STRIPES), np.uint32)
    for row in (
        df.mapInArrow(count_partition, schema)
        .groupBy("strip")
        .applyInArrow(sum_stripe, schema)
        .collect()
    ):
        table[row.strip] = _decompress_counts(row.counts)
    return table.ravel()


def hash_bits_for_rows(df: DataFrame) -> int:
    """Return the hash bits needed for at least 16 slots per row, capped at ``MAX_BITS``."""
    return min(max(df.count().bit_length() + 4, 16), MAX_BITS)


def hash_bits_for_words(texts: DataFrame) -> int:
    """Return the hash bits for about one slot per 40 words of ``text``, capped at ``MAX_BITS``."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return min(max((total_bytes // 256).bit_length(), 16), MAX_BITS)


def look_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the value for each hash in a count table, or in a table derived from one."""
    return table.take(_slots(hashes, len(table).bit_length() - 1))


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)


def _compress_counts(counts: np.ndarray) -> bytes:
    """Downcast counts to the smallest integer type, compress them and prepend the byte width."""
    downcast = counts.astype(np.min_scalar_type(counts.max()))
    return bytes([downcast.itemsize]) + zstandard.compress(downcast.tobytes(), 1)


def _decompress_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data[1:]), f"u{data[0]}").astype(np.int64)
