"""Exact substring deduplication using super-k-mer partitioning (Li et al., 2013).

The *minimiser* of a window is the minimum hash of its word n-grams. Identical windows share a
minimiser, and adjacent windows usually do. Each *segment* (a run of windows with the same
minimiser) is shuffled to that minimiser's bucket as a single string, and each bucket sorts its
windows to find exact duplicates. A word is shuffled about three times instead of once per window.

Two measures limit bucket skew. Identical segments are deduplicated before the shuffle and again as
they are read, keeping the earliest. Windows with a very frequent minimiser are shuffled
individually, partitioned by the hash of the whole window.

Very long texts are processed in chunks, so a task needs little more memory than the text itself.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, flatten

from rooftally.llm.arrays import (
    to_binary_array,
    coalesce_batches,
    flatten_list_column,
    splitmix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    positions_in_runs,
    concat_ranges,
    get_bytes_and_offsets,
    run_start_mask,
)
from rooftally.llm.frames import stored, estimate_num_partitions, select_unique_texts
from rooftally.llm.tallies import hash_bits_for_rows, look_up, count_hashes
from rooftally.llm.words import (
    PORTION_BYTES,
    hash_ngrams,
    split_batches,
    iter_text_chunks,
    iter_batch_slices,
    split_words,
)

# Target segments per bucket. A minimiser with a quarter this many is split up as a hot key.
BUCKET_STRINGS = 60_000
_BUCKETS_PER_TASK = 4
_MAX_RUN_WINDOWS = 32
_SHUFFLE_BATCH_BYTES = 16 << 20
# A segment of ``windows`` windows starting at word ``start``. Null ``words`` marks a duplicate.
_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "words": pa.binary(),
    }
)
# Per-segment metadata in a parcel (a compressed shuffle block). ``bytes`` is the text length.
_SEGMENT_HEADER_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("windows", "u1"), ("bytes", "<i4")]
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, stop: long>>, text binary"
)


@dataclass(frozen=True)
class _WindowSplitter:
    """Splits texts into windows of ``size`` words, with minimisers of ``minimiser`` words."""

    size: int
    minimiser: int
    piece_bytes: int = PORTION_BYTES

    def in_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, int]]:
        """Yield batches of whole texts, or chunks of a long text, each with its word offset.

        Chunks overlap by ``size - 1`` words, so each window falls in exactly one chunk.
        """
        for docs in (
            b[rows]
            for b in batches
            for rows in iter_batch_slices(b["text"], self.piece_bytes)
        ):
            if len(docs) > 1:
                yield docs, 0
                continue
            words, word_offset = [], 0
            for chunk in iter_text_chunks(
                docs["text"][0].as_buffer(), limit=self.piece_bytes
            ):
                words += chunk.split()
                text = pa.array([b" ".join(words)])
                yield pa.record_batch(
                    {"doc_id": docs["doc_id"], "text": text}
                ), word_offset
                consumed = max(len(words) - self.size + 1, 0)
                words = words[consumed:]
                word_offset = word_offset + consumed

    def minimisers(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the minimiser of each segment, one array per chunk."""
        for chunk, _ in self.in_pieces([docs]):
            words = split_words(chunk["text"])
            doc_idx, _, keys = self._of(words.hashes(), words.firsts)
            yield keys[run_start_mask(doc_idx, keys)]

    def stretches(
        self, docs: pa.RecordBatch, word_offset: int, is_hot_key: np.ndarray
    ) -> pa.RecordBatch:
        """Split a chunk from ``in_pieces`` into segments, each with its bucketing ``key``."""
        normalised = [b" ".join(text.split()) for text in docs["text"].to_pylist()]
        words = split_words(pa.array(normalised, pa.binary()))
        hashes = words.hashes()
        doc_idx, first_word, keys = self._of(hashes, words.firsts)
        is_hot = look_up(is_hot_key, keys)
        if is_hot.any():
            keys[is_hot] = hash_ngrams(hashes, self.size)[first_word[is_hot]]

        run_positions = positions_in_runs(np.cumsum(run_start_mask(doc_idx, keys)))
        heads = np.flatnonzero(run_positions % _MAX_RUN_WINDOWS == 0)
        counts = np.diff(heads, append=len(keys))
        doc_idx = doc_idx[heads]
        first_word = first_word[heads]
        ends = words.ends[first_word + counts + self.size - 2]
        columns = [
            docs["doc_id"].take(doc_idx),
            word_offset + first_word - words.firsts[doc_idx],
            counts,
            _substrings(words.data, words.starts[first_word], ends),
        ]
        return pa.record_batch(columns, _SEGMENT_SCHEMA).append_column(
            "key", pa.array(keys[heads])
        )

    def repeats(self, segments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``doc_id`` and start of windows duplicating an earlier one in ``segments``."""
        counts = np.asarray(segments["windows"])
        texts = segments["words"]
        data, offsets = get_bytes_and_offsets(texts)
        window_hashes, begins, ends = np.empty((3, counts.sum()), np.int64)
        window_offsets = lengths_to_offsets(counts)
        for rows in iter_batch_slices(texts):
            words = split_words(texts[rows])
            first_word = concat_ranges(words.firsts[:-1], counts[rows])
            prefix_sums = lengths_to_offsets(words.hashes().view(np.int64))
            window_slice = slice(window_offsets[rows.start], window_offsets[rows.stop])
            window_hashes[window_slice] = (
                prefix_sums[first_word + self.size] - prefix_sums[first_word]
            )
            begins[window_slice] = offsets[rows.start] + words.starts[first_word]
            ends[window_slice] = (
                offsets[rows.start] + words.ends[first_word + self.size - 1]
            )

        # Sort by hash first, so only windows with equal hashes need to be sorted by their text.
        order = np.argsort(window_hashes)
        is_first = run_start_mask(window_hashes[order])
        candidates = order[~(is_first & np.roll(is_first, -1))]
        windows = pa.record_batch(
            {
                "words": _substrings(data, begins[candidates], ends[candidates])
                .dictionary_encode()
                .indices,
                "doc_id": np.repeat(segments["doc_id"], counts)[candidates],
                "start": concat_ranges(np.asarray(segments["start"]), counts)[
                    candidates
                ],
            }
        ).sort_by([(name, "ascending") for name in ("words", "doc_id", "start")])
        is_duplicate = ~run_start_mask(np.asarray(windows["words"]))
        return (
            np.asarray(windows["doc_id"])[is_duplicate],
            np.asarray(windows["start"])[is_duplicate],
        )

    def _of(
        self, hashes: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, first word index and minimiser of every window."""
        counts = np.maximum(np.diff(doc_offsets) - self.size + 1, 0)
        first_word = concat_ranges(doc_offsets[:-1], counts)
        min_hashes = hash_ngrams(hashes, self.minimiser)
        width = 1
        while step := min(width, self.size - self.minimiser + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return (
            lengths_to_run_ids(counts),
            first_word,
            splitmix64(min_hashes[first_word]),
        )


def repeated_spans(
    docs: DataFrame,
    window_words: int = 20,
    *,
    minimiser_words: int = 4,
    bucket_strings: int = BUCKET_STRINGS,
    piece_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Return ``doc_id, start, stop``: zero-based word spans covered by duplicate windows.

    Spans within a document may overlap. See ``remove_repeated_passages`` for the matching rules.
    """
    if window_words < 1 or minimiser_words < 1:
        raise ValueError("Windows and minimisers have at least one word")
    spark = docs.sparkSession
    texts = select_unique_texts(docs)
    splitter = _WindowSplitter(
        window_words, min(minimiser_words, window_words), piece_bytes
    )
    minimiser_counts = count_hashes(
        texts, splitter.minimisers, hash_bits_for_rows(texts) - 4
    )
    is_hot_key = spark.sparkContext.broadcast(
        minimiser_counts > minimiser_counts.mean() + bucket_strings / 4
    )
    num_partitions = estimate_num_partitions(
        spark, int(minimiser_counts.sum()), _BUCKETS_PER_TASK * bucket_strings
    )

    def bucket_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = splitter.in_pieces(batches)
        segments = (splitter.stretches(*chunk, is_hot_key.value) for chunk in chunks)
        for batch in coalesce_batches(segments, _SHUFFLE_BATCH_BYTES):
            yield _parcels(
                _deduplicate_segments(batch), _BUCKETS_PER_TASK * num_partitions
            )

    def find_duplicate_spans(
        parcels: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        distinct = pa.RecordBatch.from_pylist([], _SEGMENT_SCHEMA)
        for batch in coalesce_batches(
            map(_unpack_segments, parcels), _SHUFFLE_BATCH_BYTES
        ):
            segments = _deduplicate_segments(pa.concat_batches([distinct, batch]))
            duplicates = segments.filter(pc.is_null(segments["words"]))
            distinct = segments.drop_null()
            doc_ids, starts, counts = map(np.asarray, duplicates.columns[:3])
            yield _merge_spans(doc_ids, starts, starts + counts + window_words - 1)
        doc_ids, starts = splitter.repeats(distinct)
        yield _merge_spans(doc_ids, starts, starts + window_words)

    return (
        texts.mapInArrow(bucket_segments, "bucket long, labels binary, words binary")
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_duplicate_spans, "doc_id long, start long, stop long")
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    *,
    piece_bytes: int = PORTION_BYTES,
    **options: int,
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id, n_words, n_removed, removed_spans, text``.

    A window is ``window_words`` consecutive words of one document. A word is removed if it is in a
    window that also occurs earlier, either under a smaller ``doc_id`` or earlier in the same text.
    Windows are compared on the original input and by their words, never by hash alone. The
    remaining words are joined with spaces.

    Null text is treated as empty, and nothing is removed from a text shorter than a window. Texts
    are never truncated. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by
    ``doc_id`` (see ``deduplicate_by_key``). Empty input gives empty output. Other columns are not
    read.
    """

    def strip_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_remove_spans(batch, piece_bytes) for batch in split_batches(batches))

    spans_by_doc = repeated_spans(
        docs, window_words, piece_bytes=piece_bytes, **options
    ).groupBy("doc_id")
    span_bounds = spans_by_doc.agg(
        flatten(collect_list(array("start", "stop"))).alias("edges")
    )
    return (
        select_unique_texts(docs)
        .join(stored(span_bounds, "repeated-spans"), "doc_id", "left")
        .mapInArrow(strip_duplicates, _RESULT_SCHEMA)
        .withColumn("text", col("text").cast("string"))
    )


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Null out ``words`` in later copies of a segment, since all their windows are duplicates."""
    codes = np.asarray(segments["words"].dictionary_encode().indices.fill_null(-1))
    non_unique = np.flatnonzero(np.bincount(codes + 1)[codes + 1] > 1)
    doc_ids, starts = (
        np.asarray(segments[name])[non_unique] for name in ("doc_id", "start")
    )
    non_unique = non_unique[np.lexsort((starts, doc_ids, codes[non_unique]))]
    is_duplicate = np.zeros(len(codes), bool)
    is_duplicate[non_unique] = ~run_start_mask(codes[non_unique])
    words = pc.if_else(is_duplicate, None, segments["words"])
    return segments.set_column(_SEGMENT_SCHEMA.get_field_index("words"), "words", words)


def _parcels(segments: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Pack segments into one compressed shuffle block (a parcel) per bucket.

    Known duplicates are bucketed by ``doc_id`` so that their spans can be merged. A large corpus
    has so many buckets that a block holds only a segment or two, so there is no per-block header.
    """
    doc_id_hashes = splitmix64(np.asarray(segments["doc_id"]).view(np.uint64))
    keys = np.where(pc.is_null(segments["words"]), doc_id_hashes, segments["key"])
    bucket_ids = (keys % np.uint64(num_buckets)).view(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    segments = segments.drop_columns("key").take(order)
    bucket_ids = bucket_ids[order]
    bounds = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
    data, offsets = get_bytes_and_offsets(segments["words"])
    headers = np.empty(len(segments), _SEGMENT_HEADER_DTYPE)
    headers["bytes"] = np.diff(offsets)
    for name in ("doc_id", "start", "windows"):
        headers[name] = segments[name]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bounds[:-1]],
            "labels": _compress_slices(
                headers.view(np.uint8), bounds * _SEGMENT_HEADER_DTYPE.itemsize
            ),
            "words": _compress_slices(data, offsets[bounds]),
        }
    )


def _unpack_segments(parcels: pa.RecordBatch) -> pa.RecordBatch:
    """Decompress the shuffle blocks in ``parcels`` back into segments."""
    decompress = zstandard.ZstdDecompressor().decompress
    headers, data = (
        np.frombuffer(b"".join(map(decompress, parcels[name].to_pylist())), dtype)
        for name, dtype in (("labels", _SEGMENT_HEADER_DTYPE), ("words", np.uint8))
    )
    words = pc.if_else(
        headers["bytes"] == 0,
        None,
        to_binary_array(data, lengths_to_offsets(headers["bytes"])),
    )
    header_columns = [headers[name].copy() for name in ("doc_id", "start", "windows")]
    return pa.record_batch([*header_columns, words], _SEGMENT_SCHEMA)


def _compress_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(data[a:b]) for a, b in pairwise(offsets.tolist())], pa.binary()
    )


def _substrings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    text = data.tobytes()
    slices = (text[a:b] for a, b in zip(begins.tolist(), ends.tolist()))
    return pa.array(slices, pa.binary(), size=len(begins))


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    """Merge adjacent or overlapping spans and return sorted ``doc_id, start, stop`` rows."""
    unique_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    # Starts and stops can be sorted independently: a gap is where a start exceeds the prior stop.
    starts = np.sort(doc_idx << 32 | starts)
    stops = np.sort(doc_idx << 32 | stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    return pa.record_batch(
        {
            "doc_id": unique_ids[starts >> 32],
            "start": starts & 0xFFFFFFFF,
            "stop": stops & 0xFFFFFFFF,
        }
    )


def _remove_spans(docs: pa.RecordBatch, piece_bytes: int) -> pa.RecordBatch:
    """Remove the spans in ``edges`` (alternating starts and stops) and build the result rows."""
    bounds, counts = flatten_list_column(docs["edges"])
    spans = _merge_spans(lengths_to_run_ids(counts // 2), bounds[0::2], bounds[1::2])
    span_offsets = np.searchsorted(spans["doc_id"], np.arange(len(docs) + 1))
    starts = spans["start"].to_pylist()
    stops = spans["stop"].to_pylist()
    n_words, texts = [], []
    for text, low, high in zip(docs["text"], span_offsets, span_offsets[1:]):
        begins = [0, *stops[low:high]]
        ends = [*starts[low:high], sys.maxsize]
        count, cleaned = _extract_word_ranges(
            iter_text_chunks(text.as_buffer(), limit=piece_bytes), begins, ends
        )
        n_words.append(count)
        texts.append(cleaned)
    cumulative_removed = lengths_to_offsets(np.subtract(spans["stop"], spans["start"]))
    removed_spans = spans.drop_columns("doc_id").to_struct_array()
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": n_words,
            "n_removed": np.diff(cumulative_removed[span_offsets]),
            "removed_spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), removed_spans
            ),
            "text": pa.array(texts, pa.binary()),
        }
    )


def _extract_word_ranges(
    chunks: Iterable[bytes], begins: list[int], ends: list[int]
) -> tuple[int, bytes]:
    """Return the total word count and the words in each ``[begin, end)``, joined with spaces."""
    parts, offset = [], 0
    for words in map(bytes.split, chunks):
        overlapping = slice(
            bisect_right(ends, offset), bisect_left(begins, offset + len(words))
        )
        selected = []
        for begin, end in zip(begins[overlapping], ends[overlapping]):
            selected += words[max(begin - offset, 0) : end - offset]
        parts.append(b" ".join(selected))
        offset += len(words)
    return offset, b" ".join(filter(None, parts))
