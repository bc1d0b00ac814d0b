"""SimHash near-duplicate detection with no false negatives, using covering LSH (Pagh, 2016).

Each bit position gets a non-zero label of ``radius + 1`` bits, and the mask of table ``v`` keeps
the positions whose label has odd overlap with ``v``. For any ``radius`` labels, some non-zero
``v`` is orthogonal to all of them, so two fingerprints within the radius match under that mask.

Buckets too large for one task are split recursively by applying the same scheme to their unmasked
bits, until every bucket is small. This loses no pairs, and candidate pairs are never materialized.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    xxhash64,
)

from rooftally.llm.arrays import iter_forward_pairs, positions_in_runs, run_start_mask
from rooftally.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    to_star_edges,
)
from rooftally.llm.frames import (
    Materializer,
    deduplicate_by_key,
    scratch_tables,
    stored,
    estimate_num_partitions,
    select_unique_texts,
    wrap_in_struct,
)
from rooftally.llm.words import iter_text_chunks
from rooftally.operators.joins import broadcast_if_few

# Maximum bucket size for pairwise comparison; larger buckets are split.
BUCKET_ROWS = 1024
_ROWS_PER_TASK = 500_000
# A chunk of this size has too few words to overflow a 16-bit counter.
_CHUNK_BYTES = 1 << 16
_MAX_DISTANCE = 6


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Compute the unsigned SimHash of ``text``: the bits set in over half its XXH64 shingle hashes.

    Only A-Z are lower-cased. A text with fewer than ``shingle_words`` words is a single shingle,
    and a text with no words hashes to 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def covering_masks(free_bits: int, radius: int) -> list[int]:
    """Return submasks of ``free_bits`` such that any ``radius`` bits are disjoint from some mask."""
    num_tables = 2 ** (radius + 1) - 1
    bits = [1 << position for position in range(64) if free_bits >> position & 1]
    labels = [index % num_tables + 1 for index in range(len(bits))]
    return [
        sum(bit for bit, label in zip(bits, labels) if (label & table).bit_count() % 2)
        for table in range(1, num_tables + 1)
    ]


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2, seed: int = 42
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is 16 hex digits. Fingerprints within a Hamming distance of ``max_distance`` are
    linked, and ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null and empty texts have fingerprint zero and are linked like any other. Texts are never
    truncated. Rows with a null ``doc_id`` are dropped and the rest are deduplicated on it (see
    ``deduplicate_by_key``). Empty input gives empty output. Other columns are not read.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                fingerprint(text.as_py(), shingle_words, seed) for text in batch["text"]
            ]
            bits = np.array(hashes, np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": bits})

    hashed = select_unique_texts(docs).mapInArrow(
        compute_fingerprints, "doc_id long, bits long"
    )
    return assign_component_ids(stored(hashed, "simhashes"), max_distance).select(
        "doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2, seed: int = 42
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns."""
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance, seed=seed
    )
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    return (
        wrap_in_struct(deduplicate_by_key(docs))
        .join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
    )


def assign_component_ids(
    hashed: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id, bits``. The input should be cheap to read twice."""
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {_MAX_DISTANCE} bits")
    with scratch_tables(hashed.sparkSession, "simhash") as store:
        unique_hashes = store(hashed.groupBy("bits").agg(F.min("doc_id").alias("node")))
        buckets = _assign_buckets(unique_hashes, max_distance, bucket_rows, store)
        num_entries = unique_hashes.count() * len(covering_masks(0, max_distance))
        roots = find_connected_components(
            _build_edges(buckets, num_entries, max_distance), store
        )
        labelled = unique_hashes.join(roots, "node", "left").select(
            "bits", coalesce("parent", "node").alias("component_id")
        )
        return hashed.join(stored(labelled, "simhash-groups"), "bits")


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield the word shingles of ``text``, one chunk at a time."""
    words = []
    for chunk in iter_text_chunks(text, limit=_CHUNK_BYTES):
        if chunk_words := chunk.lower().split():
            words = words[max(len(words) - size + 1, 0) :] + chunk_words
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < len(words) < size:
        yield [b" ".join(words)]


def _build_edges(buckets: DataFrame, num_entries: int, radius: int) -> DataFrame:
    """Build edges with the same connected components as linking all pairs within ``radius``."""

    def compare_within_buckets(members: pa.Table) -> pa.Table:
        members = members.sort_by("bucket")
        bits = np.asarray(members["bits"]).view(np.uint64)
        nodes = np.asarray(members["node"])
        bucket_ids = np.cumsum(run_start_mask(np.asarray(members["bucket"])))
        edges = []
        for left, right in iter_forward_pairs(
            positions_in_runs(bucket_ids[::-1])[::-1]
        ):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= radius
            edges.append(to_star_edges(nodes[left[is_match]], nodes[right[is_match]]))
        return pa.Table.from_batches(edges)

    num_shards = 8 * estimate_num_partitions(
        buckets.sparkSession, num_entries, _ROWS_PER_TASK
    )
    sharded = buckets.withColumn("lot", pmod("bucket", lit(num_shards)))
    return sharded.groupBy("lot").applyInArrow(compare_within_buckets, EDGE_SCHEMA)


def _assign_buckets(
    unique_hashes: DataFrame, radius: int, bucket_rows: int, store: Materializer
) -> DataFrame:
    """Return ``bucket, bits, node`` so that any two fingerprints within ``radius`` share a bucket."""
    pending = unique_hashes.withColumn("outer", lit(0).cast("long"))
    masks = {0}
    result = None
    while True:
        bucket = xxhash64("outer", "mask", col("bits").bitwiseAND(col("mask")))
        entries = _explode_submasks(pending, masks, radius).withColumn("bucket", bucket)
        # A mask that adds no bits is not split again: its bucket members differ in fewer bits than
        # there are tables.
        sizes = entries.filter("mask != outer").groupBy("bucket", "mask").count()
        oversized = store(sizes.filter(col("count") > bucket_rows))
        masks = {
            row.mask % 2**64 for row in oversized.select("mask").distinct().collect()
        }
        oversized = broadcast_if_few(oversized.select("bucket"))

        assigned = entries.join(oversized, "bucket", "left_anti").select(
            "bucket", "bits", "node"
        )
        result = assigned if result is None else result.union(assigned)
        if not masks:
            return result
        members = entries.join(oversized, "bucket", "left_semi")
        pending = store(
            members.select("bits", "node", col("mask").alias("outer")).distinct()
        )


def _explode_submasks(
    pending: DataFrame, parent_masks: set[int], radius: int
) -> DataFrame:
    """Emit each row once per ``mask`` that extends its ``outer`` mask to cover the free bits."""
    mask_pairs = sorted(
        {
            (m, m | submask)
            for m in parent_masks
            for submask in covering_masks(~m, radius)
        }
    )
    parents, masks = np.array(mask_pairs, np.uint64).view(np.int64).T
    if len(parent_masks) == 1:
        return pending.withColumn("mask", explode(lit(masks)))
    mask_lookup = pending.sparkSession.createDataFrame(
        pa.table({"outer": parents, "mask": masks})
    )
    return pending.join(broadcast(mask_lookup), "outer")
