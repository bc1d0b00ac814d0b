"""Task-local part of the nearest neighbour search: k-d tree construction and queries."""

from dataclasses import dataclass, replace

import numpy as np

_LEAF_SIZE = 256


@dataclass(frozen=True)
class Cells:
    """A balanced k-d tree whose leaves are the cells; node ``i`` has children ``2i`` and ``2i+1``.

    ``least_group`` and ``greatest_group`` bound each node's group IDs to detect single-group nodes.
    """

    depth: int
    low: np.ndarray
    high: np.ndarray
    least_group: np.ndarray | None = None
    greatest_group: np.ndarray | None = None

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "Cells":
        """Build a tree of the given ``depth`` using median splits on the highest-variance axis."""
        low = np.full((2 << depth, points.shape[1]), -np.inf)
        high = -low
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axis, split_value = (
                _choose_split(node_points) if len(node_points) else (0, low[node, 0])
            )
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = split_value
            is_left = node_points[:, axis] < split_value
            points_by_node[left], points_by_node[right] = (
                node_points[is_left],
                node_points[~is_left],
            )
        return cls(depth, low, high)

    def holding(self, cell_ids: np.ndarray, groups: np.ndarray) -> "Cells":
        """Return a copy with group bounds computed from paired ``cell_ids`` and ``groups``."""
        min_group = np.full(len(self.low), np.iinfo(np.int64).max)
        max_group = np.full(len(self.low), np.iinfo(np.int64).min)
        for height in range(self.depth + 1):
            np.minimum.at(min_group, cell_ids >> height, groups)
            np.maximum.at(max_group, cell_ids >> height, groups)
        return replace(self, least_group=min_group, greatest_group=max_group)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points >= self.high[2 * nodes]).any(axis=1)
        return nodes

    def within(
        self, points: np.ndarray, groups: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point indexes and IDs of the cells within each point's radius.

        Excludes the point's own cell and cells with no points from other groups.
        """
        query_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            query_idx = np.repeat(query_idx, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            deltas = points[query_idx] - np.clip(
                points[query_idx], self.low[nodes], self.high[nodes]
            )
            query_groups = groups[query_idx]
            has_other_groups = (self.least_group[nodes] < query_groups) | (
                self.greatest_group[nodes] > query_groups
            )
            is_candidate = has_other_groups & (
                np.linalg.norm(deltas, axis=1) < radii[query_idx]
            )
            query_idx = query_idx[is_candidate]
            nodes = nodes[is_candidate]
        is_other_cell = nodes != self.home(points)[query_idx]
        return query_idx[is_other_cell], nodes[is_other_cell]


def knn_excluding_group(
    queries: np.ndarray,
    query_groups: np.ndarray,
    points: np.ndarray,
    groups: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indexes of each query's ``k`` nearest neighbours in other groups.

    Results are unordered. If fewer than ``k`` exist, the distances are padded with infinity.
    """
    tree = Cells.fit(points, required_tree_depth(len(points), _LEAF_SIZE))
    point_cells = tree.home(points)
    tree = tree.holding(point_cells, groups)
    indexes_by_cell = _group_indexes_by_value(point_cells)
    best_sq_dists = np.full((len(queries), k), np.inf)
    best_idx = np.zeros((len(queries), k), np.int64)

    def search_cells(query_idx: np.ndarray, cell_ids: np.ndarray) -> None:
        for cell_id, pair_idx in _group_indexes_by_value(cell_ids).items():
            rows = query_idx[pair_idx]
            point_idx = indexes_by_cell.get(cell_id, query_idx[:0])
            axes = zip(queries[rows].T, points[point_idx].T)
            sq_dists = sum(np.subtract.outer(*axis) ** 2 for axis in axes)
            sq_dists[np.equal.outer(query_groups[rows], groups[point_idx])] = np.inf
            candidate_idx = np.hstack(
                [best_idx[rows], np.broadcast_to(point_idx, sq_dists.shape)]
            )
            sq_dists = np.hstack([best_sq_dists[rows], sq_dists])
            top_k = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
            best_sq_dists[rows] = np.take_along_axis(sq_dists, top_k, axis=1)
            best_idx[rows] = np.take_along_axis(candidate_idx, top_k, axis=1)

    search_cells(np.arange(len(queries)), tree.home(queries))
    search_cells(
        *tree.within(queries, query_groups, np.sqrt(best_sq_dists.max(axis=1)))
    )
    return np.sqrt(best_sq_dists), best_idx


def required_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the depth needed to split ``num_points`` into cells of at most ``leaf_size``."""
    return (max(num_points - 1, 0) // leaf_size).bit_length()


def _choose_split(points: np.ndarray) -> tuple[int, float]:
    """Choose a split axis and value that make both sides non-empty, unless all points are equal."""
    # Subtract the minimum so that rounding error cannot give a constant axis non-zero variance.
    axis = int((points - points.min(axis=0)).var(axis=0).argmax())
    values = points[:, axis]
    second_smallest = values[values > values.min()].min(initial=values.max())
    return axis, max(np.median(values), second_smallest)


def _group_indexes_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct, np.split(order, starts[1:])))
