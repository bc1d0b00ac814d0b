"""Distributed connected components for graphs that need not fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from rooftally.llm.arrays import coalesce_batches
from rooftally.llm.frames import Materializer

EDGE_SCHEMA = "node long, parent long"
_CONTRACTION_BATCH_BYTES = 16 << 20


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``node, parent``, mapping each non-root node to its component's root (smallest node).

    ``edges`` has the same columns, with ``parent`` the smaller endpoint. Each iteration hooks a node's
    smaller neighbours onto the smallest of them, shortcuts the node to its grandparent (pointer
    jumping), and contracts edges locally in each task. Minima are aggregated map-side, and the joins
    are between materialized tables, so adaptive query execution can split the skewed partitions of a
    high-degree node.
    """
    while True:
        edges = materialize(edges.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA))
        parents = edges.groupBy("node").agg(
            F.min("parent").alias("lowest"),
            (F.min("parent") < F.max("parent")).alias("forked"),
        )
        parents = materialize(parents)
        grandparents = parents.select(
            col("node").alias("lowest"), col("lowest").alias("above")
        )
        ancestors = parents.join(grandparents, "lowest", "left")
        if not ancestors.filter(col("forked") | col("above").isNotNull()).count():
            return parents.select("node", col("lowest").alias("parent"))
        shortcut_edges = ancestors.select("node", coalesce("above", "lowest"))
        hooked_edges = edges.join(parents.filter("forked"), "node").filter(
            "parent != lowest"
        )
        edges = shortcut_edges.union(hooked_edges.select("parent", "lowest")).toDF(
            "node", "parent"
        )


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Contract each component into a star, linking all its other nodes to the smallest one."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "parent": nodes[root[non_roots]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _CONTRACTION_BATCH_BYTES):
        yield to_star_edges(np.asarray(batch["node"]), np.asarray(batch["parent"]))
