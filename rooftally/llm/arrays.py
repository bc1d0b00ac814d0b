"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit values (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, in its run of equal neighbours."""
    index = np.arange(len(values))
    return index - np.maximum.accumulate(np.where(run_start_mask(values), index, 0))


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh ``limit`` at most, or hold one element that weighs more."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_forward_pairs(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each index ``i`` with the ``counts[i]`` indices after it, in portions that fit the cache."""
    for part in chunk_by_weight(counts, 1 << 16):
        index = np.arange(part.start, part.stop)
        yield np.repeat(index, counts[part]), concat_ranges(index + 1, counts[part])


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, and the offsets of its values among them."""
    column = to_contiguous_array(column).cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column with the bytes of ``values[offsets[i]:offsets[i + 1]]`` in row ``i``."""
    cuts = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, cuts, data])


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a list column, and the number in each row; a null list has none."""
    column = to_contiguous_array(column)
    return np.asarray(column.flatten()), np.asarray(column.value_lengths().fill_null(0))


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A row for each list, cut off or filled up with zeros at ``width``."""
    values, lengths = flatten_list_column(lists)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    kept = np.minimum(lengths, width)
    matrix[np.arange(width) < kept[:, None]] = values[
        concat_ranges(lengths_to_offsets(lengths)[:-1], kept)
    ]
    return matrix


def factorize(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of a column without nulls, and each row's place among them."""
    coded = to_contiguous_array(column).dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices)


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``numbered`` for the rows of a matrix."""
    count, width = matrix.shape
    rows, places = factorize(
        to_binary_array(matrix.ravel(), np.arange(count + 1) * width)
    )
    return (
        get_bytes_and_offsets(rows)[0].view(matrix.dtype).reshape(len(rows), width),
        places,
    )


def coalesce_batches(
    parts: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Consecutive batches joined into ones of about ``min_bytes``."""
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += part.nbytes
        if size >= min_bytes:
            joined = pa.concat_batches(waiting)
            waiting = []
            size = 0
            yield joined
    if waiting:
        yield pa.concat_batches(waiting)
