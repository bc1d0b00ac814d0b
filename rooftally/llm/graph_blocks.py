"""Executor-side computations on one block of a nearest-neighbour graph.

A vector's ``code``, either 8-bit quantized or unrounded, is scaled so that its largest component is
127, and its ``weight`` records that component's original magnitude. For a fixed ``a``, ranking by
``dot(code_a, code_b) * weight_b`` equals ranking by inner product, up to rounding. Scores are
stored relative to ``a``'s self-score, so that float32 can still distinguish very close vectors.
"""

import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rooftally.llm.arrays import (
    flatten_list_column,
    lengths_to_run_ids,
    positions_in_runs,
    get_bytes_and_offsets,
)
from rooftally.operators.blocks import to_list_array

# ``owner`` is a node or query id; ``links`` holds its top neighbours so far, by descending score.
LINKS_SCHEMA = "owner long, links array<long>, scores array<float>"
_MAX_FLOATS_PER_CHUNK = 1 << 19


class Block(NamedTuple):
    """The neighbourhoods of a subset of nodes, with a copy of every vector they reference.

    ``members[i]`` lists the neighbourhood of ``nodes[i]`` as row indices into ``ids``, ``codes``,
    ``weights`` and ``floors``, padded with the node itself. A floor is the score threshold that a
    candidate must exceed. ``is_fresh`` marks members added to their neighbourhood in the last pass.
    """

    nodes: np.ndarray
    members: np.ndarray
    ids: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    floors: np.ndarray
    is_fresh: np.ndarray

    @classmethod
    def of(
        cls, neighbourhoods: pa.Table, vectors: pa.Table, code_type: type
    ) -> "Block":
        neighbourhoods = neighbourhoods.sort_by("node")
        vectors = vectors.sort_by("node")
        nodes = np.asarray(neighbourhoods["node"])
        ids = np.asarray(vectors["node"])
        member_ids, counts = flatten_list_column(neighbourhoods["members"])
        members = np.repeat(np.searchsorted(ids, nodes)[:, None], counts.max(), axis=1)
        row_idx = lengths_to_run_ids(counts)
        members[row_idx, positions_in_runs(row_idx)] = np.searchsorted(ids, member_ids)
        weights = np.asarray(vectors["weight"])
        floors = np.asarray(vectors["floor"])
        is_fresh = (
            np.arange(counts.max()) < np.asarray(neighbourhoods["n_fresh"])[:, None]
        )
        codes = _to_code_matrix(vectors, code_type)
        return cls(
            nodes, members.astype(np.int32), ids, codes, weights, floors, is_fresh
        )

    @classmethod
    def of_group(cls, vectors: pa.Table, code_type: type) -> "Block":
        """Build a block with a single neighbourhood of all ``vectors``, which have no links yet."""
        ids = np.asarray(vectors["node"])
        weights = np.asarray(vectors["weight"])
        members = np.arange(len(ids))[None]
        floors = np.full(len(ids), -np.inf, np.float32)
        codes = _to_code_matrix(vectors, code_type)
        return cls(
            ids[:1], members, ids, codes, weights, floors, np.ones(members.shape, bool)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Block":
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for values in self:
            np.save(stream, values)
        return stream.getvalue()

    def introduce(self, degree: int) -> pa.Table:
        """Return up to ``degree`` candidate links per member, from an NN-Descent local join.

        A candidate must share a neighbourhood with the member and score above the member's floor.
        Pairs in which neither member is new have already been compared and are excluded.
        """
        candidates = []
        for chunk in self._parts(len(self.members)):
            members = self.members[chunk]
            is_fresh = self.is_fresh[chunk]
            codes = _to_floats(self.codes.take(members, axis=0))
            scores = codes @ codes.transpose(0, 2, 1).copy()
            scores *= self.weights[members][:, None, :]
            scores = (scores - np.einsum("nii->ni", scores)[:, :, None]).astype(
                np.float32
            )
            is_candidate = scores > self.floors[members][:, :, None]
            is_candidate &= members[:, :, None] != members[:, None, :]
            is_candidate &= is_fresh[:, :, None] | is_fresh[:, None, :]
            row_idx, owner_idx, neighbour_idx = np.nonzero(is_candidate)
            candidates.append(
                (
                    members[row_idx, owner_idx],
                    members[row_idx, neighbour_idx],
                    scores[is_candidate],
                )
            )
        owners, neighbours, scores = map(np.concatenate, zip(*candidates))
        return select_top_links(self.ids[owners], self.ids[neighbours], scores, degree)

    def expand(self, visits: pa.Table, beam_width: int) -> pa.Table:
        """Return each query's top members of the visited neighbourhoods that exceed its floor.

        If a visited node is not in this block, its id is used to pick an arbitrary entry point.
        """
        visited_nodes = np.asarray(visits["node"])
        query_ids = np.asarray(visits["owner"])
        row_idx = np.searchsorted(self.nodes, visited_nodes) % len(self.nodes)
        row_idx = np.where(
            self.nodes[row_idx] == visited_nodes,
            row_idx,
            visited_nodes % len(self.nodes),
        )
        query_codes = _to_floats(_to_code_matrix(visits, self.codes.dtype))
        floors = np.asarray(visits["floor"])
        self_scores = (query_codes**2).sum(axis=1) * np.asarray(visits["weight"])
        candidates = []
        for chunk in self._parts(len(row_idx)):
            members = self.members[row_idx[chunk]]
            codes = _to_floats(self.codes.take(members, axis=0))
            scores = (codes @ query_codes[chunk, :, None])[:, :, 0] * self.weights[
                members
            ]
            scores = (scores - self_scores[chunk, None]).astype(np.float32)
            is_candidate = scores > floors[chunk, None]
            candidates.append(
                (
                    query_ids[chunk][np.nonzero(is_candidate)[0]],
                    members[is_candidate],
                    scores[is_candidate],
                )
            )
        owners, neighbours, scores = map(np.concatenate, zip(*candidates))
        return select_top_links(owners, self.ids[neighbours], scores, beam_width)

    def _parts(self, num_rows: int) -> list[slice]:
        width = self.members.shape[1]
        chunk_size = max(
            1, _MAX_FLOATS_PER_CHUNK // (width * max(width, self.codes.shape[1]))
        )
        return [
            slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
        ]


def select_top_links(
    owners: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, limit: int
) -> pa.Table:
    """Return each owner's top ``limit`` distinct neighbours, breaking ties by the smaller id.

    The result follows ``LINKS_SCHEMA`` and is sorted by ascending owner.
    """
    (owner_ids, owner_idx), (neighbour_ids, neighbour_idx) = _factorize_ids(
        owners
    ), _factorize_ids(neighbours)
    _, unique_idx = np.unique(
        owner_idx * len(neighbour_ids) + neighbour_idx, return_index=True
    )
    score_bits = scores[unique_idx].view(np.int32).astype(np.int64)
    descending_key = (1 << 31) - np.where(
        score_bits < 0, -(score_bits & 0x7FFFFFFF), score_bits
    )
    ranked_idx = unique_idx[
        np.argsort(owner_idx[unique_idx] << 32 | descending_key, kind="stable")
    ]
    top_idx = ranked_idx[positions_in_runs(owner_idx[ranked_idx]) < limit]
    counts = np.bincount(owner_idx[top_idx], minlength=len(owner_ids))
    list_columns = {
        "links": to_list_array(neighbours[top_idx], counts),
        "scores": to_list_array(scores[top_idx], counts),
    }
    return pa.table({"owner": owner_ids} | list_columns)


def merge_candidate_links(
    current: pa.Table, candidates: pa.Table, limit: int
) -> pa.Table:
    """Merge ``candidates`` into ``current``, keeping the top links; ``fresh`` lists new ones."""
    current = current.sort_by("owner")
    current_edges = _flatten_links(current)
    candidate_edges = _flatten_links(candidates)
    top_links = select_top_links(
        *map(np.concatenate, zip(current_edges, candidate_edges)), limit
    )
    owners, links, scores = _flatten_links(top_links)

    row_idx, current_row_idx = (
        np.searchsorted(current["owner"], ids) for ids in (owners, current_edges[0])
    )
    link_ids, link_idx = _factorize_ids(np.concatenate([links, current_edges[1]]))
    edge_keys = np.concatenate([row_idx, current_row_idx]) * len(link_ids) + link_idx
    is_fresh = ~np.isin(
        edge_keys[: len(links)], edge_keys[len(links) :], assume_unique=True
    )
    counts, fresh_counts = (
        np.bincount(idx, minlength=len(current)) for idx in (row_idx, row_idx[is_fresh])
    )
    updated_columns = {
        "links": to_list_array(links, counts),
        "scores": to_list_array(scores, counts),
        "fresh": to_list_array(links[is_fresh], fresh_counts),
    }
    return pa.table(
        {
            name: updated_columns.get(name, current[name])
            for name in current.schema.names
        }
    )


def _flatten_links(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (links, counts), (scores, _) = flatten_list_column(
        table["links"]
    ), flatten_list_column(table["scores"])
    return np.repeat(np.asarray(table["owner"]), counts), links, scores


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the index of each input id among them."""
    encoded = pa.array(ids).dictionary_encode()
    unique_ids, inverse = np.unique(encoded.dictionary, return_inverse=True)
    return unique_ids, inverse.take(encoded.indices)


def _to_code_matrix(table: pa.Table, code_type: type) -> np.ndarray:
    return (
        get_bytes_and_offsets(table["code"])[0].view(code_type).reshape(len(table), -1)
    )


def _to_floats(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.promote_types(codes.dtype, np.float32), copy=False)
