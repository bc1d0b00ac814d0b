"""Exact top-k inner product search with pivot-based candidate pruning.

Vectors are stored with their distances to the pivots, grouped by nearest pivot into bounded-size
blocks. A query first searches one block of its nearest pivot to get a score threshold. It is then
routed only to blocks whose bounding box of distances could reach that threshold, and within them
scores only the vectors that their own upper bound does not rule out; see ``pivot_table``.

Pivots are chosen from a bounded sample. They affect pruning efficiency, never the results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    forall,
    inline,
    lit,
    nvl,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from rooftally.llm.arrays import to_contiguous_array, to_padded_matrix
from rooftally.llm.frames import (
    Materializer,
    deduplicate_by_key,
    limit_arrow_batch_size,
    scratch_tables,
    stored,
)
from rooftally.llm.grid import JoinSide, cogroup_in_blocks
from rooftally.llm.pivot_table import (
    LOWEST_SCORE,
    PivotTable,
    choose_pivots,
    compute_pivot_distances,
    compute_score_upper_bounds,
)
from rooftally.operators.blocks import to_list_array, list_array_to_matrix
from rooftally.operators.joins import broadcast_if_few

NUM_PIVOTS = 32
# Approximate number of elements per block of vectors or queries; also bounds the pivot sample.
ELEMENTS_PER_BLOCK = 1 << 20
_BOXES_PER_GROUP = 256
_BLOCK_KEYS = ["pivot", "block"]


def quantize_vectors(
    df: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component to ``floor(scale * x)`` clipped to 64 bits.

    Vectors that are null or contain a null or non-finite component are dropped; empty and zero
    vectors are kept. Rows with a null id are dropped, and the rest are deduplicated by id (see
    ``deduplicate_by_key``). Other columns are not read.
    """
    vectors = df.select(
        col(id_col).cast("long").alias("vec_id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    quantized = transform("vector", lambda x: floor(x * scale))
    return deduplicate_by_key(vectors.filter(is_finite), "vec_id", "vector").withColumn(
        "vector", quantized
    )


@dataclass(frozen=True)
class PivotIndex:
    """A pivot index for exact top-k search.

    ``table`` holds the vectors with their ``distances`` and blocks; ``boxes`` holds one bounding box
    per block.
    """

    pivots: np.ndarray
    table: DataFrame
    boxes: DataFrame
    blocks_per_pivot: list[int]
    block_rows: int
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        pivots: int = NUM_PIVOTS,
        block_numbers: int = ELEMENTS_PER_BLOCK,
    ) -> "PivotIndex":
        """Index the output of ``quantize_vectors`` for top-``k`` search."""
        if k < 1 or pivots < 1:
            raise ValueError("Ask for at least one neighbour and one pivot")
        limit_arrow_batch_size(vectors.sparkSession)
        dimension = vectors.agg(F.max(size("vector"))).first()[0] or 0
        block_rows = max(block_numbers // (dimension + pivots), 1)
        sample = vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(
            min(block_rows, 32 * pivots)
        )
        pivot_vectors = choose_pivots(
            to_padded_matrix(sample.toArrow()["vector"], dimension), pivots
        )

        # Among identical vectors, only the k + 1 smallest ids can appear in any top-k result. Spark
        # applies this limit in each task before the shuffle, so heavy duplication causes no skew.
        row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        candidates = (
            vectors.withColumn("place", row_number)
            .filter(col("place") <= k + 1)
            .drop("place")
        )
        table = stored(_with_pivot_distances(candidates, pivot_vectors), "pivot-table")
        rows_per_pivot = dict(table.groupBy("pivot").count().collect())
        blocks_per_pivot = [
            -(-rows_per_pivot.get(pivot, 1) // block_rows)
            for pivot in range(len(pivot_vectors))
        ]
        table = table.withColumn("block", _assign_block(blocks_per_pivot))
        low, high = (
            array(
                *(
                    agg_fn(col("distances")[pivot])
                    for pivot in range(len(pivot_vectors))
                )
            )
            for agg_fn in (F.min, F.max)
        )
        boxes = table.groupBy(*_BLOCK_KEYS).agg(low.alias("low"), high.alias("high"))
        return cls(
            pivot_vectors,
            table,
            stored(boxes, "pivot-boxes"),
            blocks_per_pivot,
            block_rows,
            k,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

        ``queries`` must come from ``quantize_vectors``. The row with the query's own id is excluded,
        and all other rows are returned if there are fewer than ``k``. Ties, such as between duplicate
        vectors, go to the smaller ``vec_id``. The shorter of two vectors is zero-padded, and scores
        are clipped to 64 bits. The result is empty if there are no vectors or no queries.
        """
        with scratch_tables(queries.sparkSession, "pivot-search") as materialize:
            with_distances = _with_pivot_distances(
                queries.select("vec_id", "vector"), self.pivots
            )
            initial_probes = materialize(
                with_distances.withColumn("block", _assign_block(self.blocks_per_pivot))
            )
            default_threshold = lit(LOWEST_SCORE)
            initial_matches = materialize(
                self._visit(
                    initial_probes.withColumn("floor", default_threshold), materialize
                )
            )
            thresholds = initial_matches.filter(col("rank") == self.k).select(
                "query_id", "score"
            )
            thresholds = broadcast_if_few(thresholds.toDF("vec_id", "floor"))
            with_thresholds = initial_probes.join(thresholds, "vec_id", "left")
            routes = materialize(
                self._routes(
                    with_thresholds.withColumn(
                        "floor", nvl("floor", default_threshold)
                    ),
                    materialize,
                )
            )
            probes = routes.select("*", inline("route")).drop("route")
            return stored(
                self._best(initial_matches.union(self._visit(probes, materialize))),
                "exact-neighbours",
            )

    def _routes(self, queries: DataFrame, materialize: Materializer) -> DataFrame:
        """Add a ``route`` of unsearched blocks whose upper bound reaches the query's ``floor`` score."""
        passthrough_cols = ["vec_id", "vector", "distances", "floor"]

        def route_queries(boxes: pa.Table, queries: pa.Table) -> pa.Table:
            if not len(boxes) or not len(queries):
                return pa.table({})
            low, high = (
                list_array_to_matrix(boxes[name]).T.copy() for name in ("low", "high")
            )
            upper_bounds = [
                compute_score_upper_bounds(distances, low, high)
                for distances in list_array_to_matrix(queries["distances"])
            ]
            same_pivot, same_block = (
                np.equal.outer(queries[name], boxes[name]) for name in _BLOCK_KEYS
            )
            should_probe = (
                np.stack(upper_bounds) >= np.asarray(queries["floor"])[:, None]
            ) & ~(same_pivot & same_block)
            target_blocks = to_contiguous_array(
                boxes.select(_BLOCK_KEYS).to_struct_array()
            ).take(should_probe.nonzero()[1])
            return queries.select(passthrough_cols).append_column(
                "route", to_list_array(target_blocks, should_probe.sum(1))
            )

        boxes = self.boxes.withColumn("box", xxhash64(*_BLOCK_KEYS))
        join_sides = JoinSide(boxes, "box", _BOXES_PER_GROUP), JoinSide(
            queries, "vec_id", self.block_rows
        )
        output_template = queries.select(
            *passthrough_cols, array(struct(*_BLOCK_KEYS)).alias("route")
        )
        return cogroup_in_blocks(*join_sides, [], materialize).applyInArrow(
            route_queries, output_template.schema.toNullable()
        )

    def _visit(self, probes: DataFrame, materialize: Materializer) -> DataFrame:
        """Return each query's top matches in the block it probes, ranked within that block."""
        k, dimension = self.k, self.pivots.shape[1]

        def search_block(block: pa.Table, queries: pa.Table) -> pa.Table:
            if not len(block) or not len(queries):
                return pa.table({})
            block_arrays, query_arrays = (
                (
                    np.asarray(rows["vec_id"]),
                    to_padded_matrix(rows["vector"], dimension),
                    list_array_to_matrix(rows["distances"]),
                )
                for rows in (block, queries)
            )
            table = PivotTable(*block_arrays)
            thresholds = queries["floor"].to_pylist()
            results = [
                table.nearest(*query, k, threshold)
                for *query, threshold in zip(*query_arrays, thresholds)
            ]
            counts = [len(result.ids) for result in results]
            return pa.table(
                {
                    "query_id": np.repeat(query_arrays[0], counts),
                    "rank": np.concatenate(
                        [np.arange(n, dtype=np.int32) + 1 for n in counts]
                    ),
                    "vec_id": np.concatenate([result.ids for result in results]),
                    "score": np.concatenate([result.scores for result in results]),
                }
            )

        # Blocks are assigned by hash, so some exceed the target size; allow headroom to avoid splitting them.
        index_side = JoinSide(self.table, "vec_id", 2 * self.block_rows)
        cogrouped = cogroup_in_blocks(
            index_side,
            JoinSide(probes, "vec_id", self.block_rows),
            _BLOCK_KEYS,
            materialize,
        )
        return cogrouped.applyInArrow(
            search_block, "query_id long, rank int, vec_id long, score long"
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = matches.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(col("rank") <= self.k)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the ``distances`` to the pivots, and the nearest ``pivot`` other than the origin.

    Components beyond the pivots' dimension are ignored, since indexed vectors are all zero there.
    """

    @arrow_udf("array<float>")
    def pivot_distances_udf(vector_array: pa.Array) -> pa.Array:
        distances = compute_pivot_distances(
            to_padded_matrix(vector_array, pivots.shape[1]), pivots
        )
        return to_list_array(distances.ravel(), np.full(len(distances), len(pivots)))

    non_origin_distances = F.slice("distances", 2, len(pivots))
    nearest_pivot = coalesce(
        array_position(non_origin_distances, array_min(non_origin_distances)), lit(0)
    ).cast("int")
    return vectors.withColumn("distances", pivot_distances_udf("vector")).withColumn(
        "pivot", nearest_pivot
    )


def _assign_block(blocks_per_pivot: list[int]) -> Column:
    return pmod(xxhash64("vec_id"), lit(blocks_per_pivot)[col("pivot")])
