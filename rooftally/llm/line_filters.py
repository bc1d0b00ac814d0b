"""Executor-side candidate filters for an exact Jaccard similarity join between lines.

A line is represented as its set of words, sorted by ascending frequency. Two similar lines must
share a word early in that order (prefix filter; Xiao et al., 2008), and the Hamming distance of
their bitmaps cannot exceed the size of the sets' symmetric difference (bitmap filter; Sandes et
al., 2020). The filters produce no false negatives.

Words are compared by their bytes. The filters see only word hashes, but a hash collision can only
make lines look more similar than they are.
"""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa

from rooftally.llm.arrays import (
    to_binary_array,
    iter_forward_pairs,
    flatten_list_column,
    splitmix64,
    factorize,
    lengths_to_offsets,
    lengths_to_run_ids,
    positions_in_runs,
    concat_ranges,
    get_bytes_and_offsets,
    run_start_mask,
)
from rooftally.llm.tallies import look_up
from rooftally.llm.words import split_batches, span_hashes, split_words
from rooftally.operators.blocks import to_list_array

SIGNATURE_SCHEMA = "size int, prefix array<int>, rare int, bitmap binary"
PAIR_SCHEMA = "doc_id long, line_no int, earlier_doc_id long, earlier_line_no int"
# Bit flags for an entry's role in its group: it probes for earlier lines, it can be matched by
# probes, and the lines that share its word were split across several groups.
PROBES, INDEXED, SPLIT = 1, 2, 4

# Number of words a signature keeps beyond the prefix, used to subdivide the blocks of hot words.
EXTRA_PREFIX_WORDS = 3

# Words are sorted by frequency class, then by this many bits of their hash.
_HASH_BITS = 44
_MAX_BITMAP_WORDS = 64
_ENTRY_DTYPE = np.dtype(
    [
        ("group", "u8"),
        ("doc_id", "i8"),
        ("line_no", "i4"),
        ("size", "i4"),
        ("position", "i4"),
        ("role", "i4"),
    ]
)


def word_hashes(docs: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Hash every word in the ``text`` column."""
    return (split_words(batch["text"]).hashes() for batch in split_batches([docs]))


def hash_line_ids(lines: pa.RecordBatch) -> np.ndarray:
    """Hash each ``(doc_id, line_no)`` pair."""
    doc_ids, line_nos = (
        np.asarray(lines[name]).astype(np.uint64) for name in ("doc_id", "line_no")
    )
    return splitmix64(splitmix64(doc_ids) + line_nos)


def compute_line_digests(lines: pa.RecordBatch) -> pa.Array:
    """Return the SHA-256 of each ``text`` after stripping surrounding whitespace."""
    texts = lines["text"].to_numpy(zero_copy_only=False)
    return pa.array([sha256(text.strip()).digest() for text in texts], pa.binary())


def bucketize_frequencies(counts: np.ndarray | int) -> np.ndarray:
    """Map counts to log-scale frequency classes from 0 to 63, with two classes per doubling."""
    log_counts = np.maximum(np.atleast_1d(counts), 1, dtype=np.float32)
    np.log2(log_counts, out=log_counts)
    log_counts *= 2
    return np.minimum(log_counts.astype(np.uint8), 63)


def split_lines(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Split documents into ``doc_id, line_no, text`` rows, zero-indexed and keeping line feeds."""
    data, offsets = get_bytes_and_offsets(docs["text"])
    newline_offsets = np.flatnonzero(data == 0x0A)
    doc_idx = lengths_to_run_ids(np.diff(np.searchsorted(newline_offsets, offsets)) + 1)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "line_no": positions_in_runs(doc_idx).astype(np.int32),
            "text": to_binary_array(
                data, np.sort(np.concatenate([offsets, newline_offsets + 1]))
            ),
        }
    )


def with_signatures(
    lines: pa.RecordBatch,
    freq_classes: np.ndarray,
    threshold: Fraction,
    rare_cutoff: int,
) -> pa.RecordBatch:
    """Add the ``SIGNATURE_SCHEMA`` columns to one batch of lines, dropping blank lines.

    ``prefix`` holds a line's rarest words, of which the first ``rare`` occur fewer than
    ``rare_cutoff`` times in the corpus. An extra last column, ``further``, holds the words that
    follow the prefix, padded with zeros.
    """
    words = split_words(lines["text"])
    vocabulary, word_ids = factorize(words.as_array())
    data, offsets = get_bytes_and_offsets(vocabulary)
    hashes = span_hashes(data, offsets[:-1], offsets[1:])
    keys = look_up(freq_classes, hashes).astype(np.uint64) << _HASH_BITS
    keys |= hashes & np.uint64(2**_HASH_BITS - 1)
    order = np.argsort(keys)
    vocab_ranks = np.empty(len(keys), np.int64)
    keys, vocab_ranks[order] = keys[order], np.arange(len(keys))

    counts = np.diff(words.firsts)
    non_blank = np.flatnonzero(counts)
    occurrences = np.repeat(non_blank << 32, counts[non_blank]) | vocab_ranks.take(
        word_ids
    )
    occurrences.sort()
    occurrences = occurrences[run_start_mask(occurrences)]
    line_starts = np.searchsorted(occurrences, non_blank << 32)
    ranks = occurrences & 0xFFFFFFFF
    sizes = np.diff(line_starts, append=len(occurrences))
    prefix_sizes = sizes + sizes * -threshold.numerator // threshold.denominator + 1
    first_frequent_rank = np.searchsorted(
        keys, bucketize_frequencies(rare_cutoff).astype(np.uint64) << _HASH_BITS
    )
    rare_counts = (
        np.searchsorted(occurrences, non_blank << 32 | first_frequent_rank)
        - line_starts
    )
    extra_positions = prefix_sizes[:, None] + np.arange(EXTRA_PREFIX_WORDS)
    short_keys = keys.astype(np.int32)
    extra_words = short_keys[
        ranks.take(line_starts[:, None] + extra_positions, mode="clip")
    ]
    extra_words[extra_positions >= sizes[:, None]] = 0

    bitmap_hashes = splitmix64(keys).take(ranks)
    widths = _bitmap_word_count(sizes)
    bitmap_offsets = lengths_to_offsets(widths)
    bitmaps = np.zeros(bitmap_offsets[-1], np.uint64)
    bitmap_idx = bitmap_hashes.view(np.int64) & np.repeat(widths - 1, sizes)
    bitmap_idx += np.repeat(bitmap_offsets[:-1], sizes)
    np.bitwise_xor.at(bitmaps, bitmap_idx, np.uint64(1) << (bitmap_hashes >> 58))

    signature = {
        "size": sizes.astype(np.int32),
        "prefix": to_list_array(
            short_keys[ranks.take(concat_ranges(line_starts, prefix_sizes))],
            prefix_sizes,
        ),
        "rare": np.minimum(rare_counts, prefix_sizes).astype(np.int32),
        "bitmap": to_binary_array(bitmaps, bitmap_offsets),
        "further": to_list_array(
            extra_words.ravel(), np.full(len(extra_words), EXTRA_PREFIX_WORDS)
        ),
    }
    lines = lines if len(non_blank) == len(lines) else lines.take(non_blank)
    return pa.record_batch(dict(zip(lines.schema.names, lines.columns)) | signature)


def pack_entries(rows: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Build one entry per element of ``words`` and pack the entries into one row per hash bucket.

    In the input, ``position`` is the index of the first of these words within its line, and
    ``cell`` is the subgroup of a word's lines that the entry belongs to. Returns
    ``lot, entries, bitmaps``, where ``lot`` is the bucket ID.
    """
    words, counts = flatten_list_column(rows["words"])
    row_idx = lengths_to_run_ids(counts)
    group_keys = (
        np.asarray(rows["cell"]).take(row_idx) << 32 | words.view(np.uint32)
    ).view(np.uint64)
    bucket_ids = (splitmix64(group_keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    row_idx = row_idx.take(order)
    bucket_ids = bucket_ids.take(order)

    entries = np.empty(len(order), _ENTRY_DTYPE)
    entries["group"] = group_keys.take(order)
    entries["position"] = concat_ranges(np.asarray(rows["position"]), counts).take(
        order
    )
    for name in ("doc_id", "line_no", "size", "role"):
        entries[name] = np.asarray(rows[name]).take(row_idx)
    data, offsets = get_bytes_and_offsets(rows["bitmap"])
    widths = (np.diff(offsets) // 8).take(row_idx)
    bitmaps = data.view(np.uint64).take(
        concat_ranges((offsets // 8).take(row_idx), widths)
    )

    bucket_offsets = np.append(
        np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids)
    )
    return pa.record_batch(
        {
            "lot": bucket_ids[bucket_offsets[:-1]].astype(np.int64),
            "entries": to_binary_array(entries, bucket_offsets),
            "bitmaps": to_binary_array(
                bitmaps, lengths_to_offsets(widths)[bucket_offsets]
            ),
        }
    )


def find_best_candidates(packed_entries: pa.Table, threshold: Fraction) -> pa.Table:
    """Pair each line in a bucket that may have a match with its best earlier candidate, or null.

    The best candidate has the smallest bitmap distance. ``unsettled`` flags lines that may have
    other earlier candidates, in this group or another.
    """
    bucket = _EntryBucket(packed_entries, threshold)
    num_entries = len(bucket.entries)
    is_split = bucket.entries["role"] & SPLIT != 0
    may_match = is_split.copy()
    candidate_counts = np.zeros(num_entries, np.int64)
    best = np.full(num_entries, np.iinfo(np.int64).max)
    for later, earlier, distance in bucket.candidates():
        may_match[later] = may_match[earlier] = True
        np.add.at(candidate_counts, later, 1)
        np.minimum.at(best, later, distance * num_entries + earlier)
    rows = np.flatnonzero(may_match)
    best_pairs = bucket.pairs(
        rows, best[rows] % num_entries, missing=candidate_counts[rows] == 0
    )
    return best_pairs.append_column(
        "unsettled", pa.array((is_split | (candidate_counts > 1))[rows])
    )


def iter_candidate_pairs(
    packed_entries: pa.Table, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield every (probe, earlier line) pair in a bucket that passes the filters."""
    bucket = _EntryBucket(packed_entries, threshold)
    for later, earlier, _ in bucket.candidates():
        yield from bucket.pairs(later, earlier).to_batches()


class _EntryBucket:
    """The entries of one hash bucket of complete groups, sorted by group and size."""

    def __init__(self, packed_entries: pa.Table, threshold: Fraction):
        entries = get_bytes_and_offsets(packed_entries["entries"])[0].view(_ENTRY_DTYPE)
        group_ids = np.asarray(pa.array(entries["group"]).dictionary_encode().indices)
        keys = group_ids.astype(np.int64) << 32 | entries["size"]
        order = np.argsort(keys, kind="stable")
        widths = _bitmap_word_count(entries["size"])
        self.entries = entries.take(order)
        self._keys = keys.take(order)
        self._bits = get_bytes_and_offsets(packed_entries["bitmaps"])[0].view(np.uint64)
        bitmap_starts = lengths_to_offsets(widths)[:-1]
        self._firsts = bitmap_starts.take(order)
        self._widths = widths.take(order)
        self._narrow = np.bitwise_xor.reduceat(self._bits, bitmap_starts).take(order)
        self._threshold = threshold

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (later index, earlier index, bitmap distance) for pairs that pass every filter."""
        numerator, denominator = self._threshold.as_integer_ratio()
        sizes = self.entries["size"].astype(np.int64)
        # Combined length and position filter: the largest line that the remaining words can match.
        max_match_sizes = (sizes - self.entries["position"]) * (
            numerator + denominator
        ) // numerator - sizes
        stops = np.searchsorted(
            self._keys, self._keys - sizes + max_match_sizes.clip(0, 2**31), "right"
        )

        for smaller, larger in iter_forward_pairs(
            np.maximum(stops - np.arange(len(sizes)) - 1, 0)
        ):
            smaller_sizes = sizes.take(smaller)
            max_distance = (
                (smaller_sizes + sizes.take(larger))
                * (denominator - numerator)
                // (denominator + numerator)
            )
            coarse_distance = np.bitwise_count(
                self._narrow.take(smaller) ^ self._narrow.take(larger)
            )
            passing = np.flatnonzero(
                (coarse_distance <= max_distance)
                & (smaller_sizes <= max_match_sizes.take(larger))
            )
            later, earlier = self._by_age(smaller[passing], larger[passing])
            roles = self.entries["role"]
            has_valid_roles = (roles[later] & PROBES != 0) & (
                roles[earlier] & INDEXED != 0
            )
            later = later[has_valid_roles]
            earlier = earlier[has_valid_roles]
            distance = self._bitmap_distance(later, earlier)
            is_close = distance <= max_distance[passing][has_valid_roles]
            yield later[is_close], earlier[is_close], distance[is_close]

    def pairs(
        self, later: np.ndarray, earlier: np.ndarray, missing: np.ndarray | None = None
    ) -> pa.Table:
        """Convert pairs of entry indices to a ``PAIR_SCHEMA`` table of line keys."""
        key_names = ("doc_id", "line_no")
        earlier_cols = {
            f"earlier_{n}": pa.array(self.entries[n][earlier], mask=missing)
            for n in key_names
        }
        return pa.table(
            {name: self.entries[name][later] for name in key_names} | earlier_cols
        )

    def _by_age(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_ids = self.entries["doc_id"]
        line_nos = self.entries["line_no"]
        is_same_doc = doc_ids[left] == doc_ids[right]
        is_later = np.where(
            is_same_doc,
            line_nos[left] > line_nos[right],
            doc_ids[left] > doc_ids[right],
        )
        return np.where(is_later, left, right), np.where(is_later, right, left)

    def _bitmap_distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's Hamming distance, XOR-folding the wider bitmap to match the other."""
        widths = np.minimum(self._widths[left], self._widths[right])
        distance = np.zeros(len(left), np.int64)
        for width in np.flatnonzero(np.bincount(widths)):
            pair_idx = np.flatnonzero(widths == width)
            diff_bits = self._folded(left[pair_idx], width) ^ self._folded(
                right[pair_idx], width
            )
            distance[pair_idx] = np.bitwise_count(diff_bits).sum(axis=1)
        return distance

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(self._bits, width)
        bitmap_starts = self._firsts[rows]
        widths = self._widths[rows]
        folded = windows[bitmap_starts]
        for offset in range(width, widths.max(), width):
            wider = np.flatnonzero(widths > offset)
            folded[wider] ^= windows[bitmap_starts[wider] + offset]
        return folded


def _bitmap_word_count(sizes: np.ndarray) -> np.ndarray:
    """Return each line's bitmap width in 64-bit words.

    The width is the smallest power of two that gives one bit per distinct word of the line, capped
    at ``_MAX_BITMAP_WORDS``.
    """
    return np.minimum(
        1 << np.frexp((sizes - 1) // 64)[1].astype(np.int64), _MAX_BITMAP_WORDS
    )
