"""Vectorised word tokenisation and hashing that avoids creating a Python object per word.

A word is a run of characters other than ASCII whitespace, which matches the behaviour of
``bytes.split``.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from rooftally.llm.arrays import (
    to_binary_array,
    chunk_by_weight,
    splitmix64,
    get_bytes_and_offsets,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Process text in chunks of this size so that arrays stay small and fit in the CPU cache.
PORTION_BYTES = 1 << 20
_ROW_BYTES = 64
_VECTORISED_BYTES = 32
_LOOK_AHEAD_BYTES = 1 << 12

BytePredicate = Callable[[np.ndarray], np.ndarray]


class WordOffsets(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``firsts[t]:firsts[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def as_array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return spans(self.data, self.starts, self.ends)


def iter_batch_slices(texts: pa.Array, limit: int = PORTION_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` bytes and ``limit / 64`` rows, or of a single text."""
    return chunk_by_weight(np.diff(get_bytes_and_offsets(texts)[1]) + _ROW_BYTES, limit)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def iter_text_chunks(
    text: bytes | pa.Buffer,
    is_delimiter: BytePredicate = is_space,
    limit: int = PORTION_BYTES,
) -> Iterator[bytes]:
    """Yield one or more chunks of ``text``, split at the first delimiter after ``limit`` bytes."""
    data = np.frombuffer(text, np.uint8)
    start = 0
    stop = limit
    while stop < len(data):
        delimiters = np.flatnonzero(is_delimiter(data[stop : stop + _LOOK_AHEAD_BYTES]))
        if len(delimiters):
            yield data[start : stop + delimiters[0]].tobytes()
            start = stop + delimiters[0]
            stop = stop + delimiters[0] + limit
        else:
            stop += _LOOK_AHEAD_BYTES
    yield data[start:].tobytes()


def split_words(
    texts: pa.Array | pa.ChunkedArray, is_delimiter: BytePredicate = is_space
) -> WordOffsets:
    """Return the word offsets in string or binary ``texts``. Null texts have no words."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = ~is_delimiter(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return WordOffsets(data, starts, ends, np.searchsorted(starts, offsets))


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract sorted, non-overlapping spans of ``data`` as an Arrow binary array."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    return to_binary_array(data, offsets).take(np.arange(0, 2 * len(starts), 2))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    lengths = ends - starts

    hashes = uint64_view[starts] & masks.take(lengths, mode="clip")
    hashes = splitmix64(
        hashes + lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        remaining = lengths[pending] - offset
        next_block = uint64_view[starts[pending] + offset] & masks.take(
            remaining, mode="clip"
        )
        hashes[pending] = splitmix64(hashes[pending] ^ next_block)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive values, in order of start position."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for shift in range(1, size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += hashes[shift : shift + count]
    return splitmix64(ngram_hashes)
