"""Approximate nearest neighbours by inner product: NN-descent (Dong et al., 2011) and beam search.

A single graph indexes all vectors and is initialized from random groups. Each iteration self-joins
the graph, comparing a node's new neighbours (incoming or outgoing) with its other neighbours and
keeping the best links. A query traverses the graph greedily, expanding the unvisited nodes in its
beam until none remain.

Nodes are hash-partitioned into blocks of bounded size, and a vector is sent once to each block that
needs it. Identical vectors are deduplicated into one node, and a hub node keeps only its best
incoming links, so neighbourhood size is independent of data size. Every iteration is written to
shared storage. The final graph stays there, partitioned by block, so a search shuffles only the
queries that are still active.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from rooftally.llm.arrays import to_binary_array
from rooftally.llm.frames import (
    deduplicate_by_key,
    scratch_tables,
    materialize,
    materialize_partitioned,
    stored,
)
from rooftally.llm.graph_blocks import LINKS_SCHEMA, Block, merge_candidate_links
from rooftally.operators.blocks import list_array_to_matrix
from rooftally.operators.joins import BROADCAST_ROWS

GRAPH_DEGREE = 32
BEAM_WIDTH = 256
# Recall is measured against brute force on this many queries, sampled by hash.
NUM_RECALL_QUERIES = 256
# NN-descent has converged when an iteration replaces less than this fraction of the links.
_CONVERGENCE_THRESHOLD = 0.25
_FIRST_GROUPS, _GROUP_NODES = 2, 256
# Size limits: vector bytes per block, blocks per task, and visits and links per group.
_BLOCK_BYTES = 8 << 20
_BLOCKS_PER_TASK = 8
_VISITS_PER_GROUP = 40_000
_LINKS_PER_GROUP = 20_000
_NUM_RANDOM_STARTS = 8
# Oversampling factor for the candidates that are rescored against the original vectors.
_RESCORE_FACTOR = 3
# Keep doubling the beam only while the miss rate falls to this fraction of its last value or less.
_MAX_MISS_RATIO = 0.9


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN index: ``points`` holds distinct vectors and their smallest ids, ``blocks`` the graph."""

    points: DataFrame
    blocks: DataFrame
    n_points: int
    n_blocks: int
    dimension: int
    k: int
    code_type: type
    largest: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        degree: int = GRAPH_DEGREE,
        code_type: type = np.int8,
    ) -> "NeighbourGraph":
        """Build an index over the output of ``filter_valid_vectors`` for top-``k`` searches.

        Construction and traversal use 8-bit quantized vectors, or full precision if ``code_type``
        is ``np.float64``.
        """
        if k < 1 or degree < 1:
            raise ValueError("Ask for at least one neighbour and one link")
        degree = max(degree, k)
        # Among identical vectors, only the k + 1 smallest ids can appear in a query's results.
        id_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        points = (
            vectors.withColumn("place", id_rank)
            .where(col("place") <= k + 1)
            .groupBy("vector")
            .agg(F.min("vec_id").alias("node"), collect_list("vec_id").alias("vec_ids"))
        )
        points = stored(points, "distinct-vectors")
        n_points, dimension, max_component = points.agg(
            F.count("*"), F.max(size("vector")), F.max(_max_abs_component())
        ).first()
        code_bytes = (dimension or 0) * np.dtype(code_type).itemsize
        nodes_per_block = max(
            1, _BLOCK_BYTES // (2 * degree * max(code_bytes, 2 * degree))
        )
        n_blocks = _estimate_num_groups(points, n_points, nodes_per_block)

        quantized_cols = _quantized_columns(code_type, max_component)
        nodes = points.select(
            col("node").alias("owner"), *quantized_cols, *_empty_link_columns()
        )
        blocks = _run_nn_descent(nodes, n_points, degree, n_blocks, code_type)
        return cls(
            points,
            blocks,
            n_points,
            n_blocks,
            dimension or 0,
            k,
            code_type,
            max_component,
        )

    def search(self, queries: DataFrame, beam: int = BEAM_WIDTH) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's approximate nearest neighbours.

        ``queries`` must come from ``filter_valid_vectors``. A query never matches the row with its
        own id. Scores are double-precision inner products of the original vectors, ranked in
        descending order with ties broken by the smaller ``vec_id``.
        """
        beam = max(beam, _RESCORE_FACTOR * (self.k + 1))
        queries = _resize_vectors(queries, max(self.dimension, 1))
        # Entry points are the query's own vector, if it is in the graph, plus random nodes.
        random_starts = [
            xxhash64("vec_id", lit(seed)) for seed in range(_NUM_RANDOM_STARTS)
        ]
        beams = queries.join(self.points, "vector", "left").select(
            col("vec_id").alias("owner"),
            *_quantized_columns(self.code_type, self.largest),
            *_empty_link_columns()[:2],
            array_compact(array("node", *random_starts)).alias("fresh"),
        )
        with scratch_tables(queries.sparkSession, "walks") as checkpoint:
            beams = checkpoint(beams)
            n_groups = _estimate_num_groups(
                beams, beams.count() * beam, _LINKS_PER_GROUP
            )
            is_finished = size("fresh") == 0
            finished = beams.where(is_finished)
            while (candidates := self._visit(beams, beam)) is not None:
                beams = checkpoint(
                    _merge_candidates(
                        beams.where(~is_finished), candidates, beam, n_groups
                    )
                )
                finished = finished.union(beams.where(is_finished))
            top_links = F.slice(
                "links", 1, max(beam // 4, _RESCORE_FACTOR * (self.k + 1))
            )
            shortlist = finished.select(
                col("owner").alias("query_id"), explode(top_links).alias("node")
            )
            return stored(self._rescored(shortlist, queries), "neighbours")

    def _rescored(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        products = zip_with("query", "vector", lambda a, b: a * b)
        scored = (
            candidates.join(self.points, "node")
            .join(queries.toDF("query_id", "query"), "query_id")
            .withColumn("score", aggregate(products, lit(0.0), lambda acc, x: acc + x))
        )
        return _rank_top_k(scored.withColumn("vec_id", explode("vec_ids")), self.k)

    def _visit(self, beams: DataFrame, beam: int) -> DataFrame | None:
        """Expand each query's unvisited nodes into candidates, or return None if none remain."""
        node = explode("fresh").alias("node")
        visits = beams.select("owner", "code", "weight", _score_threshold(beam), node)
        visits = visits.withColumn("block", _hash_bucket("node", self.n_blocks))
        n_salts = ceil(F.count("*") / _VISITS_PER_GROUP)
        salt_counts = materialize(visits.groupBy("block").agg(n_salts.alias("shares")))
        max_salts = salt_counts.agg(F.max("shares")).first()[0]
        if max_salts is None:
            return None
        salt_counts = (
            broadcast(salt_counts) if self.n_blocks <= BROADCAST_ROWS else salt_counts
        )
        blocks = self.blocks.join(salt_counts, "block")
        if max_salts == 1:
            return _expand_candidates(blocks, visits, ["block"], beam)

        # Handle skew from hub nodes by salting the visits and replicating the hot blocks.
        salt = pmod(xxhash64("owner", "block"), "shares")
        visits = visits.join(salt_counts, "block").withColumn("share", salt)
        replica_salts = explode(sequence(lit(1), col("shares") - 1))
        replicas = blocks.where("shares > 1").withColumn("share", replica_salts)
        return _expand_candidates(
            blocks, visits.where("share = 0"), ["block"], beam
        ).union(
            _expand_candidates(
                replicas, visits.where("share > 0"), ["block", "share"], beam
            )
        )


def filter_valid_vectors(
    rows: DataFrame, key: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id, vector`` in double precision for the rows that are valid for search.

    Drops vectors that are null, empty or all zeros, or that contain a null or non-finite component.
    Rows with a null id are also dropped, and the rest are deduplicated by id (see
    ``deduplicate_by_key``). Shorter vectors are zero-padded. Other columns are not read.
    """
    vectors = rows.select(
        col(key).cast("long").alias("vec_id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    vectors = vectors.where(is_finite & exists("vector", lambda x: x != 0))
    max_dimension = vectors.agg(F.max(size("vector"))).first()[0] or 0
    return deduplicate_by_key(
        _resize_vectors(vectors, max_dimension), "vec_id", "vector"
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    min_recall: float = 0.93,
    beam: int = BEAM_WIDTH,
) -> DataFrame:
    """Build and search a graph, raising ``RuntimeError`` if recall cannot reach ``min_recall``.

    Both inputs must come from ``filter_valid_vectors``. Returns the output of
    ``NeighbourGraph.search`` plus the measured ``recall``. If there are fewer than ``k`` other
    vectors, all of them are returned. The result is empty if either input is empty.

    If recall is too low, wider beams are tried on the sampled queries only. If that does not help,
    quantization error is hiding the neighbours, so the graph is rebuilt at full precision.
    """
    for code_type in (np.int8, np.float64):
        graph = NeighbourGraph.build(vectors, k, code_type=code_type)
        sample_queries = queries.orderBy(xxhash64("vec_id")).limit(NUM_RECALL_QUERIES)
        compute_recall = _make_recall_evaluator(
            vectors, _resize_vectors(sample_queries, graph.dimension), k
        )
        results = graph.search(queries, beam)
        width = beam
        recall = compute_recall(results)
        is_improving = True
        while recall < min_recall and is_improving and width < graph.n_points:
            width, prev_miss_rate = 2 * width, 1 - recall
            recall = compute_recall(graph.search(sample_queries, width))
            is_improving = 1 - recall <= _MAX_MISS_RATIO * prev_miss_rate
        if recall >= min_recall:
            results = results if width == beam else graph.search(queries, width)
            return results.withColumn("recall", lit(recall))
    raise RuntimeError(f"The graph reaches a recall of {recall:.3f}, not {min_recall}")


def exact_neighbours(
    vectors: DataFrame, sample_queries: DataFrame, k: int
) -> DataFrame:
    """Compute the ground truth for ``search`` by brute force.

    The queries are collected and sent to every task, so ``sample_queries`` must be small.
    """
    queries = sample_queries.toArrow()

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches if len(queries) else ()):
            batch = batch.sort_by("vec_id")
            distinct, inverse = np.unique(
                list_array_to_matrix(batch["vector"]), axis=0, return_inverse=True
            )
            scores = (list_array_to_matrix(queries["vector"]) @ distinct.T)[:, inverse]
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(
                        np.asarray(queries["vec_id"]), top_indices.shape[1]
                    ),
                    "vec_id": batch["vec_id"].take(top_indices.ravel()),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                }
            )

    return _rank_top_k(
        vectors.mapInArrow(search_batches, "query_id long, vec_id long, score double"),
        k,
    )


def _make_recall_evaluator(
    vectors: DataFrame, sample_queries: DataFrame, k: int
) -> Callable[[DataFrame], float]:
    """Return a function that computes the recall of a search result on ``sample_queries``."""
    ground_truth = exact_neighbours(vectors, sample_queries, k).groupBy("query_id")
    ground_truth = materialize(
        ground_truth.agg(F.min("score").alias("least"), F.count("*").alias("wanted"))
    )
    n_expected = ground_truth.agg(F.sum("wanted")).first()[0]
    # A tie with a query's last true neighbour, within floating-point tolerance, counts as a hit.
    is_hit = col("score") >= col("least") - 1e-12 * F.abs("least")

    def compute_recall(results: DataFrame) -> float:
        n_hits = results.join(broadcast(ground_truth), "query_id").where(is_hit).count()
        return n_hits / n_expected if n_expected else 1.0

    return compute_recall


def _run_nn_descent(
    initial_graph: DataFrame, count: int, degree: int, n_blocks: int, code_type: type
) -> DataFrame:
    """Run NN-descent on ``count`` nodes and return ``block, data``, one serialized ``Block`` per row."""

    def local_join(nodes: pa.Table, vectors: pa.Table) -> pa.Table:
        return Block.of(nodes, vectors, code_type).introduce(degree)

    def serialize_block(nodes: pa.Table, vectors: pa.Table) -> pa.Table:
        data = Block.of(nodes, vectors, code_type).to_bytes()
        return pa.table({"block": nodes["block"][:1], "data": [data]})

    with scratch_tables(initial_graph.sparkSession, "descent") as checkpoint:
        graph = checkpoint(initial_graph)
        candidates = _generate_initial_candidates(graph, count, degree, code_type)
        while True:
            graph = checkpoint(_merge_candidates(graph, candidates, degree, n_blocks))
            n_new_links, n_links = graph.agg(
                F.sum(size("fresh")), F.sum(size("links"))
            ).first()
            has_converged = (
                not n_new_links or n_new_links < _CONVERGENCE_THRESHOLD * n_links
            )
            blocks = _cogroup_neighbourhoods(
                graph, degree, n_blocks, min_fresh=int(not has_converged)
            )
            if has_converged:
                serialized = blocks.applyInArrow(
                    serialize_block, "block long, data binary"
                )
                return materialize_partitioned(
                    serialized,
                    "block",
                    _estimate_num_groups(serialized, n_blocks, _BLOCKS_PER_TASK),
                )
            candidates = blocks.applyInArrow(local_join, LINKS_SCHEMA)


def _generate_initial_candidates(
    graph: DataFrame, count: int, degree: int, code_type: type
) -> DataFrame:
    """Generate initial candidate links from each node's best matches in a few random groups."""
    n_groups = max(1, count // max(_GROUP_NODES, 4 * degree))
    assignments = graph.select(
        col("owner").alias("node"),
        "code",
        "weight",
        explode(sequence(lit(1), lit(_FIRST_GROUPS))).alias("deal"),
    ).withColumn("group", pmod(xxhash64("deal", "node"), lit(n_groups)))
    return assignments.groupBy("deal", "group").applyInArrow(
        lambda group: Block.of_group(group, code_type).introduce(degree), LINKS_SCHEMA
    )


def _cogroup_neighbourhoods(
    graph: DataFrame, degree: int, n_blocks: int, min_fresh: int
) -> PandasCogroupedOps:
    """Cogroup each block's nodes and their ``members`` with the vectors of those members.

    A neighbourhood consists of a node, its outgoing links, and the ``degree`` reverse neighbours
    that rank it highest. Its ``n_fresh`` new members come first. Neighbourhoods with fewer than
    ``min_fresh`` new members are dropped.
    """
    edges = graph.select(
        "owner", "fresh", posexplode(array_prepend("links", col("owner")))
    )
    is_new = array_contains("fresh", col("col"))
    outgoing = edges.select("owner", "col", lit(0), is_new)
    bidirectional = outgoing.union(
        edges.where("pos > 0").select("col", "owner", "pos", is_new)
    )
    rank_window = Window.partitionBy("node").orderBy(
        "place", xxhash64("member", "node")
    )
    new_members = collect_set(when(col("is_fresh"), col("member")))
    members = array_union(new_members, collect_list("member"))
    neighbourhoods = materialize(
        bidirectional.toDF("node", "member", "place", "is_fresh")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= 2 * degree + 1)
        .groupBy("node")
        .agg(members.alias("members"), size(new_members).alias("n_fresh"))
        .where(col("n_fresh") >= min_fresh)
        .withColumn("block", _hash_bucket("node", n_blocks))
    )
    block_members = neighbourhoods.select("block", explode("members").alias("owner"))
    vectors = (
        block_members.distinct()
        .join(graph, "owner")
        .select(
            "block",
            col("owner").alias("node"),
            "code",
            "weight",
            _score_threshold(degree),
        )
    )
    vectors = vectors.toDF(*vectors.columns)
    return neighbourhoods.groupBy("block").cogroup(vectors.groupBy("block"))


def _expand_candidates(
    blocks: DataFrame, visits: DataFrame, keys: list[str], beam: int
) -> DataFrame:
    """Cogroup ``blocks`` and ``visits`` on ``keys`` and return candidate links for each visit."""

    def expand(block: pa.Table, block_visits: pa.Table) -> pa.Table:
        if len(block) and len(block_visits):
            return Block.from_bytes(block["data"][0].as_py()).expand(block_visits, beam)
        return pa.table({})

    return (
        blocks.groupBy(*keys)
        .cogroup(visits.groupBy(*keys))
        .applyInArrow(expand, LINKS_SCHEMA)
    )


def _merge_candidates(
    current: DataFrame, candidates: DataFrame, limit: int, n_groups: int
) -> DataFrame:
    """Merge ``candidates`` into ``current``, keeping the top ``limit`` links per owner."""
    grouped_current, grouped_candidates = (
        df.toDF(*df.columns)
        .withColumn("group", _hash_bucket("owner", n_groups))
        .groupBy("group")
        for df in (current, candidates)
    )
    return grouped_current.cogroup(grouped_candidates).applyInArrow(
        lambda existing, proposed: merge_candidate_links(
            existing.drop_columns("group"), proposed, limit
        ),
        current.schema.toNullable(),
    )


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        scored.where("query_id != vec_id")
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _quantized_columns(code_type: type, max_component: float | None) -> list[Column]:
    """Return each vector's quantized ``code`` and ``weight``, its scale relative to ``max_component``."""

    @arrow_udf("binary")
    def quantize(vectors: pa.Array) -> pa.Array:
        matrix = list_array_to_matrix(vectors)
        max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=np.nextafter(0, 1))
        codes = 127 * (matrix / max_abs)
        codes = np.rint(codes).astype(np.int8) if code_type is np.int8 else codes
        return to_binary_array(
            codes.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    weight = least(_max_abs_component() / lit(max_component), lit(1.0))
    weight = weight.cast("float") if code_type is np.int8 else weight
    return [quantize("vector").alias("code"), weight.alias("weight")]


def _resize_vectors(vectors: DataFrame, length: int) -> DataFrame:
    padding = array_repeat(lit(0.0), length - size("vector"))
    return vectors.withColumn("vector", F.slice(concat("vector", padding), 1, length))


def _max_abs_component() -> Column:
    return greatest(array_max("vector"), -array_min("vector"))


def _empty_link_columns() -> list[Column]:
    element_types = {"links": "long", "scores": "float", "fresh": "long"}
    return [
        array().cast(f"array<{dtype}>").alias(name)
        for name, dtype in element_types.items()
    ]


def _score_threshold(limit: int) -> Column:
    """Return the score a new link must beat: the lowest once there are ``limit`` links, else -inf."""
    return coalesce(get("scores", limit - 1), lit(-np.inf).cast("float")).alias("floor")


def _estimate_num_groups(rows: DataFrame, n_items: int, items_per_group: int) -> int:
    """Return enough groups to average at most ``items_per_group`` each and keep every core busy."""
    return max(
        2 * rows.sparkSession.sparkContext.defaultParallelism,
        -(-n_items // items_per_group),
    )


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets))
