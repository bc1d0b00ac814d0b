"""Executor-side search for word pairs at edit distance 1 within one grid cell of the vocabulary.

Each word maps to a point, its vector of letter counts. A substitution increments one count and
decrements another, and an insertion only increments one, so matches lie within L1 distance 2.
Letters beyond ``NUM_DIMENSIONS`` share dimensions and counts are clipped at 127, neither of which
increases the distance between two points.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.arrays import (
    chunk_by_weight,
    factorize_rows,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

NUM_DIMENSIONS = 32
_QUERY_BATCH_SIZE = 256
_MAX_LETTERS_PER_CHUNK = 1 << 20

IndexPairs = tuple[np.ndarray, np.ndarray]


class _TreeLevel(NamedTuple):
    """Each node's bounding box, one of its points, and its left child's index (-1 for a leaf)."""

    low: np.ndarray
    high: np.ndarray
    point: np.ndarray
    left_child: np.ndarray


class KdTree:
    """A k-d tree over distinct ``points``, one per leaf, built and searched level by level."""

    def __init__(self, points: np.ndarray):
        self._levels: list[_TreeLevel] = []
        order, sizes = np.arange(len(points)), np.array([len(points)])
        while True:
            starts, is_internal = lengths_to_offsets(sizes)[:-1], sizes > 1
            bounds = (
                ufunc.reduceat(points[order], starts)
                for ufunc in (np.minimum, np.maximum)
            )
            left_child = np.where(is_internal, 2 * np.cumsum(is_internal) - 2, -1)
            self._levels.append(_TreeLevel(*bounds, order[starts], left_child))
            if not is_internal.any():
                return
            order = order[np.repeat(is_internal, sizes)]
            child_idx = _split_nodes(points[order], sizes[is_internal])
            order, sizes = order[np.argsort(child_idx, kind="stable")], np.bincount(
                child_idx
            )

    def within(self, queries: np.ndarray, raised: int, lowered: int) -> IndexPairs:
        """Run a range search and return (query, point) index pairs.

        A point matches if it differs from the query by at most ``raised`` increments and
        ``lowered`` decrements, each of which must be 0 or 1. A node is pruned as soon as its
        bounding box is out of range.
        """
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        matches = []
        for level in self._levels:
            query_points = queries.take(query_idx, axis=0)
            in_range = (
                _count_increments(query_points, level.low.take(node_idx, axis=0))
                <= raised
            )
            in_range &= (
                _count_increments(level.high.take(node_idx, axis=0), query_points)
                <= lowered
            )
            query_idx = query_idx[in_range]
            node_idx = node_idx[in_range]
            child_idx = level.left_child[node_idx]
            is_leaf = child_idx < 0
            matches.append((query_idx[is_leaf], level.point[node_idx[is_leaf]]))
            query_idx = np.repeat(query_idx[~is_leaf], 2)
            node_idx = (child_idx[~is_leaf, None] + (0, 1)).ravel()
        return tuple(map(np.concatenate, zip(*matches)))


def count_letters(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each word's letter-count vector. The letters a to z each have their own dimension."""
    word_idx = lengths_to_run_ids(np.asarray(pc.utf8_length(words)))
    counts = np.bincount(
        word_idx * NUM_DIMENSIONS + _to_code_points(words) % NUM_DIMENSIONS,
        minlength=len(words) * NUM_DIMENSIONS,
    )
    return counts.clip(max=127).astype(np.int8).reshape(-1, NUM_DIMENSIONS)


class WordIndex:
    """An index of equal-length words, backed by a k-d tree of their letter counts."""

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        self._letters = _to_code_points(words).reshape(len(words), -1)
        points, self._point_of = factorize_rows(count_letters(words))
        self._tree = KdTree(points)

    def near(self, words: pa.Array | pa.ChunkedArray) -> Iterator[IndexPairs]:
        """Yield (query word, indexed word) index pairs that are one substitution or insertion apart."""
        lengths = np.asarray(pc.utf8_length(words))
        indexed_length = self._letters.shape[1]
        for query_length in (indexed_length, indexed_length - 1):
            positions = np.flatnonzero(lengths == query_length)
            if len(positions):
                for word_idx, match_idx in self._near_of_one_length(
                    words.take(positions)
                ):
                    yield positions[word_idx], match_idx

    def _near_of_one_length(
        self, words: pa.Array | pa.ChunkedArray
    ) -> Iterator[IndexPairs]:
        """Find candidates for equal-length ``words`` by range search, then verify edit distance.

        All anagrams share a point. A single edit leaves one half of a word unchanged, so only
        candidates that share the query's prefix or suffix are looked up and compared with it.
        """
        letters = _to_code_points(words).reshape(len(words), -1)
        length = self._letters.shape[1]
        prefix_length = length // 2
        suffix_length = min(length - length // 2, length - 1)
        prefixes, suffixes = (
            _HalfWordIds(letters[:, half], self._letters[:, half], self._point_of)
            for half in (slice(prefix_length), slice(None, -suffix_length - 1, -1))
        )
        for word_idx, point_idx in self._reached(
            words, lowered=int(letters.shape[1] == length)
        ):
            for half_ids in (prefixes, suffixes):
                for query_idx, candidate_idx in half_ids.matches(
                    word_idx, point_idx, _MAX_LETTERS_PER_CHUNK // length
                ):
                    is_match = _is_one_edit_apart(
                        letters[query_idx], self._letters[candidate_idx]
                    )
                    if half_ids is suffixes:
                        is_match &= (
                            prefixes.own[query_idx] != prefixes.indexed[candidate_idx]
                        )
                    yield query_idx[is_match], candidate_idx[is_match]

    def _reached(
        self, words: pa.Array | pa.ChunkedArray, lowered: int
    ) -> Iterator[IndexPairs]:
        """Yield (word, point) index pairs for all points in range. Anagrams share one search."""
        queries, word_to_query = factorize_rows(count_letters(words))
        words_by_query = np.argsort(word_to_query, kind="stable")
        group_sizes = np.bincount(word_to_query)
        group_offsets = lengths_to_offsets(group_sizes)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_idx, point_idx = self._tree.within(
                queries[start : start + _QUERY_BATCH_SIZE], 1, lowered
            )
            query_idx += start
            for chunk in chunk_by_weight(
                group_sizes[query_idx], _MAX_LETTERS_PER_CHUNK
            ):
                counts = group_sizes[query_idx[chunk]]
                yield words_by_query[
                    concat_ranges(group_offsets[query_idx[chunk]], counts)
                ], np.repeat(point_idx[chunk], counts)


class _HalfWordIds:
    """Dictionary-encoded prefixes or suffixes of the query (``own``) and ``indexed`` words.

    Both sides share one dictionary, so two halves are equal exactly when their ids are.
    """

    def __init__(self, own: np.ndarray, indexed: np.ndarray, word_to_point: np.ndarray):
        _, half_ids = factorize_rows(np.concatenate([own, indexed]))
        self.own, self.indexed = np.split(half_ids.astype(np.int64), [len(own)])
        keys = self.indexed << 32 | word_to_point
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    def matches(
        self, word_idx: np.ndarray, point_idx: np.ndarray, chunk_size: int
    ) -> Iterator[IndexPairs]:
        """Pair each query word with the indexed words at its ``point_idx`` that share its half."""
        lookup_keys = self.own[word_idx] << 32 | point_idx
        starts, stops = (
            np.searchsorted(self._keys, lookup_keys, side) for side in ("left", "right")
        )
        counts = stops - starts
        for chunk in chunk_by_weight(counts, chunk_size):
            match_idx = self._order[concat_ranges(starts[chunk], counts[chunk])]
            yield np.repeat(word_idx[chunk], counts[chunk]), match_idx


def _is_one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Check, per row, whether ``longer`` is ``shorter`` with one letter substituted or inserted."""
    width = shorter.shape[1]
    if width == longer.shape[1]:
        return (shorter != longer).sum(axis=1) == 1
    prefix_length = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1).sum(
        axis=1
    )
    suffix_length = np.logical_and.accumulate(
        (shorter == longer[:, 1:])[:, ::-1], axis=1
    ).sum(axis=1)
    return prefix_length + suffix_length >= width


def _split_nodes(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Split each node at the mean of its highest-variance axis; return each point's child node."""
    starts = lengths_to_offsets(sizes)[:-1]
    node_idx = lengths_to_run_ids(sizes)
    deviations = (
        points
        - (np.add.reduceat(points, starts, dtype=np.int64) / sizes[:, None])[node_idx]
    )
    split_axis = np.add.reduceat(deviations**2, starts).argmax(axis=1)
    return 2 * node_idx + (deviations[np.arange(len(points)), split_axis[node_idx]] > 0)


def _count_increments(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Count, per row, the increments needed to make ``start >= end`` elementwise; exact up to 2."""
    return np.einsum("ij->i", (end - start).clip(0, 2))


def _to_code_points(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
