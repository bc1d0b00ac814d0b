"""Cached tokenisation with ``tokenizers``, encoding each distinct word about once per worker.

Words repeat often, and common tokenizers never merge across the space before a word. Texts are
split into segments at those boundaries and looked up in a NumPy cache, so only cache misses are
passed to the tokenizer.
"""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rooftally.llm.arrays import (
    splitmix64,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)
from rooftally.llm.words import PORTION_BYTES, is_space, spans

# Token ids are serialised as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
_SLOT_BITS = 22
_POOL_IDS = 1 << 23
_TEXTS_PER_CALL = 64
# Segments up to this many bytes are stored inline in a slot. Longer ones go in a dictionary.
_SHORT_BYTES = 15
_DICTIONARY_BYTES, _ENTRY_BYTES = 32 << 20, 128
# A control character registered as a special token, so the texts it delimits encode independently.
_SEPARATOR = "\x02"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# If splitting this text into segments changes its ids, fall back to encoding whole texts.
_PROBE_TEXT = "It's  one of the 1,204.5 cases;\n\n\tNew York, ΟΔΟΣ é 中文   ok... <|endoftext|> a.b \r\n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so each worker can reuse one ``Encoder`` across tasks."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(encoder_broadcast: Broadcast) -> "Encoder":
    """Get or create this worker's encoder from the result of ``broadcast_encoder``."""
    state = encoder_broadcast.value
    if "encoder" not in state:
        state["encoder"] = Encoder(state["definition"])
    return state["encoder"]


class Encoder:
    """Equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` with a bounded cache.

    The cache is two-way set-associative: a segment's hash selects two adjacent slots, and matches
    are verified against the segment's bytes. The cache is cleared when it reaches its memory limit.
    """

    def __init__(
        self, definition: str, slot_bits: int = _SLOT_BITS, pool_ids: int = _POOL_IDS
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._separating = _load_tokenizer(definition)
        self._separating.add_special_tokens([_SEPARATOR])
        self._shift = 64 - slot_bits
        # Slot layout: key head, key tail, and the segment's packed pool offset and token count.
        self._slots = np.zeros((1 << slot_bits, 3), np.uint64)
        self._long_stretches, self._long_bytes = {}, 0
        self._pool = np.zeros(pool_ids, ID_TYPE)
        self._used = 0
        self._splits = True
        expected_ids, _ = _encode(self._separating, [_PROBE_TEXT])
        self._splits = np.array_equal(
            self.encode(pa.array([_PROBE_TEXT]))[0], expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text's ids."""
        data, offsets = get_bytes_and_offsets(texts)
        if not self._splits:
            ids, counts = self._encode_each(
                _decode_slices(data, offsets[:-1], offsets[1:])
            )
            return ids, lengths_to_offsets(counts)
        id_chunks = [np.empty(0, ID_TYPE)]
        id_offsets = np.zeros(len(offsets), np.int64)
        for start, splits in _iter_chunks(data, offsets):
            ids, counts = self._look_up(
                data[start : start + splits[-1]], splits[:-1], splits[1:]
            )
            id_offsets += lengths_to_offsets(counts)[
                np.searchsorted(splits[:-1], offsets - start)
            ]
            id_chunks.append(ids)
        return np.concatenate(id_chunks), id_offsets

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but append ``end_id`` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments' token ids and token counts, encoding and caching any misses."""
        if (
            self._used > 7 * len(self._pool) // 8
            or self._long_bytes > _DICTIONARY_BYTES
        ):
            self._slots[:], self._used, self._long_stretches, self._long_bytes = (
                0,
                0,
                {},
                0,
            )
        head, tail = self._keys(data, starts, ends)
        slots = (_key_hashes(head, tail) >> self._shift).view(np.int64)
        cached_head, cached_tail, pool_refs = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero((cached_head != head) | (cached_tail != tail))
        alt_head, alt_tail, pool_refs[misses] = self._slots.take(
            slots[misses] ^ 1, axis=0
        ).T
        misses = misses[(alt_head != head[misses]) | (alt_tail != tail[misses])]

        distinct, codes = factorize(spans(data, starts[misses], ends[misses]))
        new_idx = np.empty(len(distinct), np.int64)
        new_idx[codes] = misses
        new_refs = self._remember(
            *self._encode_together(_decode_slices(data, starts[new_idx], ends[new_idx]))
        )
        target_slots = slots[new_idx] ^ (cached_tail[new_idx] != 0)
        self._slots[target_slots] = np.column_stack(
            [head[new_idx], tail[new_idx], new_refs]
        )
        pool_refs[misses] = new_refs[codes]

        counts = (pool_refs & np.uint64(0xFFFFFFFF)).view(np.int64)
        return (
            self._pool.take(concat_ranges((pool_refs >> 32).view(np.int64), counts)),
            counts,
        )

    def _keys(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a unique two-part key per segment: bytes and length if short, else a serial id."""
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        lengths = ends - starts
        uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        head = uint64_view[starts] & masks.take(lengths, mode="clip")
        tail = np.minimum(lengths, _SHORT_BYTES + 1).view(np.uint64) << 56
        tail_idx = np.flatnonzero(lengths > 8)
        tail[tail_idx] |= (
            uint64_view[starts[tail_idx] + 8]
            & masks[(lengths[tail_idx] - 8).clip(0, 7)]
        )

        long_idx = tail_idx[lengths[tail_idx] > _SHORT_BYTES]
        serial_ids = self._long_stretches
        for i, text in zip(
            long_idx.tolist(), spans(data, starts[long_idx], ends[long_idx]).to_pylist()
        ):
            if text not in serial_ids:
                serial_ids[text] = len(serial_ids)
                self._long_bytes += len(text) + _ENTRY_BYTES
            head[i] = serial_ids[text]
        return head, tail

    def _remember(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Append ids to the pool and return each segment's packed pool offset and token count."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return ((start + lengths_to_offsets(counts)[:-1]) << 32 | counts).view(
            np.uint64
        )

    def _encode_together(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Batched ``_encode_each`` for short texts, where per-call overhead dominates."""
        joined = [
            _SEPARATOR.join(texts[start : start + _TEXTS_PER_CALL]) + _SEPARATOR
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        ]
        ids, _ = _encode(self._separating, joined)
        is_separator = ids == self._separating.token_to_id(_SEPARATOR)
        if is_separator.sum() != len(texts):
            return self._encode_each(texts)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text directly with the tokenizer, returning the ids and token counts."""
        return _encode(self._plain, texts)

    @cached_property
    def _plain(self) -> Tokenizer:
        return _load_tokenizer(self._definition)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), ID_TYPE), counts


def _key_hashes(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    return splitmix64(head + tail * np.uint64(0x9E3779B97F4A7C15))


def _iter_chunks(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and relative split points of each chunk of whole segments."""
    start, size = 0, PORTION_BYTES
    while start < len(data):
        window = data[start : start + size]
        splits = _find_split_points(window, (offsets - start).clip(0, len(window)))
        # The last segment may extend past the window.
        splits = splits if start + size >= len(data) else splits[:-1]
        if len(splits) == 1:
            size *= 2
        else:
            yield start, splits
            start, size = start + splits[-1], PORTION_BYTES


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their token ids.

    Splits fall at text boundaries, before the last whitespace character preceding a word, and
    between an ASCII letter and a comma or full stop.
    """
    current_bytes, next_bytes = data[:-1], data[1:]
    word_follows = next_bytes > 0x20
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        word_follows &= next_bytes != lead_byte
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_space(current_bytes) & word_follows
    # Don't split before a text's last byte, since the following byte belongs to the next text.
    is_split[offsets - 1] = False
    is_letter = (current_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_split[1:-1] |= is_letter & ((next_bytes == ord(",")) | (next_bytes == ord(".")))
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _decode_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    text = data.tobytes()
    return [
        text[a:b].decode(errors="replace")
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
