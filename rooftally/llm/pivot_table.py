"""Pivot-table elimination (Micó, Oncina and Vidal, 1994) on one block, as it runs inside tasks.

By the triangle inequality, two vectors are at least as far apart as their distances to any pivot
differ, so the largest of those differences is a lower bound. As ``2 q·x = |q|² + |x|² - |q - x|²``,
it is also an upper bound on their inner product. The first pivot is the origin, which makes the
first distance a vector's length.
"""

from typing import NamedTuple

import numpy as np

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1
# Distances are kept in single precision. Bounds are loosened by several times their rounding.
_BOUND_TOLERANCE = 2.0**-20
_INITIAL_BATCH_SIZE = 32


class SearchResult(NamedTuple):
    """The best ids and their scores, best first, and how many vectors had to be scored."""

    ids: np.ndarray
    scores: np.ndarray
    evaluated: int


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """The origin, and then again and again the vector that is farthest from all chosen so far."""
    sample = sample.astype(np.float64)
    pivots = [np.zeros(sample.shape[1])]
    gaps = np.linalg.norm(sample, axis=1)
    while len(pivots) < count and gaps.any():
        pivots.append(sample[gaps.argmax()])
        gaps = np.minimum(gaps, np.linalg.norm(sample - pivots[-1], axis=1))
    return np.stack(pivots)


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The table: a row for each vector, with its distance to each pivot."""
    columns = [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    return np.stack(columns, axis=1, dtype=np.float32)


def compute_score_upper_bounds(
    query: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """For each box of pivot distances, a score that no vector in it exceeds.

    ``query`` has the query's own distances. ``low`` and ``high`` have a row per pivot and a column
    per box; for single vectors they are the same array.
    """
    own = query[:, None]
    gaps = np.abs(low - own) if low is high else np.maximum(low - own, own - high)
    length = high[0].astype(np.float64)
    own_length = float(query[0])
    # No distance involved exceeds this sum, again by the triangle inequality.
    apart = np.maximum(
        gaps.max(axis=0)
        - _BOUND_TOLERANCE * (length + own_length + float(query.max())),
        0,
    )
    return np.maximum(
        ((own_length**2 + length**2) * (1 + _BOUND_TOLERANCE) - apart**2) / 2,
        LOWEST_SCORE,
    )


class PivotTable:
    """Integer ``vectors`` with their ``ids`` and their rows of ``pivot_distances``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._distances = distances.T.copy()
        self._longest = float(self._distances[0].max())

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        floor: int,
    ) -> SearchResult:
        """The ``k`` best of the vectors that score ``floor`` or more, but for ``query_id``.

        Candidates are scored in the order of their bounds, in steps that double. The search stops
        at the first bound below the score to beat; an equal one may still win on its id.
        """
        bounds = compute_score_upper_bounds(distances, self._distances, self._distances)
        waiting = np.flatnonzero((bounds >= floor) & (self._ids != query_id))
        waiting = waiting[np.argsort(-bounds[waiting])]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        done = 0
        while done < len(waiting) and bounds[waiting[done]] >= floor:
            step = waiting[done : 2 * done + _INITIAL_BATCH_SIZE]
            done += len(step)
            found = self._scores(step, query, float(distances[0]))
            good = found >= floor
            ids = np.append(ids, self._ids[step[good]])
            scores = np.append(scores, found[good])
            best = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[best], scores[best]
            floor = scores[-1] if len(scores) == k else floor
        return SearchResult(ids, scores, done)

    def _scores(self, rows: np.ndarray, query: np.ndarray, length: float) -> np.ndarray:
        vectors = self._vectors.take(rows, axis=0)
        if length * self._longest < 2.0**62:
            return vectors @ query
        exact = vectors.astype(object) @ query.astype(object)
        return exact.clip(LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)
