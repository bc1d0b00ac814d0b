"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into
*lanes*, and each lane is packed as a stream: a piece goes to the open sequence with the tightest
fit, and the fullest sequence is closed when too many are open. A task tracks only the ids and free
space of the open sequences, so its memory use does not depend on lane length.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    nvl,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rooftally.llm.arrays import to_binary_array, lengths_to_run_ids, positions_in_runs
from rooftally.llm.frames import select_id_and_text
from rooftally.llm.tokenizing import broadcast_encoder, get_worker_encoder
from rooftally.llm.words import split_batches

MAX_OPEN_BINS = 1024
# Each lane ends with a few partially filled sequences, so much shorter lanes would waste space.
PIECES_PER_LANE = 8192
# Maximum text bytes per lane, and target text bytes per task. A token is about four bytes.
LANE_BYTES, TASK_BYTES = 32 << 20, 128 << 20
_TOKEN_BYTES, _ROW_BYTES = 4, 64
_LANE_SHIFT = 36


class BestFitPacker:
    """Online best-fit bin packer with at most ``open_bins`` open bins.

    Bit ``f`` of a bitset is set when some open bin has exactly ``f`` free slots. The best fit for a
    piece is therefore the lowest set bit at or above its length, and the fullest bin is the lowest
    set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity, self._room = capacity, open_bins
        self._free_spaces = 0
        self._bins_with_space = defaultdict(list)
        self._next_bin = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit {self._capacity} places"
            )
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._next_bin
            self._next_bin += 1
        if free_space > length:
            if not self._room:
                self._take(_lowest_set_bit(self._free_spaces))
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_with_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._room += 1
        return bins.pop()

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_with_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._room -= 1


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. ``start`` is the piece's token offset within the
    document, and ``ids`` holds little-endian unsigned 32-bit integers. Only the last piece of a
    document can be shorter than ``capacity``.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    encoder_broadcast = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = get_worker_encoder(encoder_broadcast).encode_documents(
                batch["text"], end_id
            )
            row_indices = lengths_to_run_ids(-(-np.diff(offsets) // capacity))
            piece_indices = positions_in_runs(row_indices)
            boundaries = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(boundaries),
                    "ids": to_binary_array(ids, boundaries),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int,
    lanes: int,
    tasks: int | None = None,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign pieces to sequences, adding ``sequence_id, offset, copy`` and keeping other columns.

    Offsets are contiguous from 0. ``copy`` is a zero-based index among duplicates with the same
    ``doc_id`` and ``piece``. Each lane is processed in rounds of about ``open_bins`` pieces, sorted
    by descending length so that short pieces can fill the gaps in bins that are still open.
    Duplicates go to different rounds. The result is deterministic, regardless of input partitioning
    and the number of ``tasks``.
    """
    if lanes < 1 or open_bins < 1:
        raise ValueError("Packing takes at least one lane and one open bin")
    pieces = pieces.drop("sequence_id", "offset", "copy")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, packer = None, None
        for batch in batches:
            lane_ids = np.asarray(batch["lane"])
            placements = []
            for lane, length in zip(
                lane_ids.tolist(), batch["row"].field("length").tolist()
            ):
                if lane != current_lane:
                    current_lane = lane
                    packer = BestFitPacker(capacity, open_bins)
                placements.append(packer.place(length))
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = pa.array(lane_ids << _LANE_SHIFT | bin_ids)
            with_sequence_ids = batch.append_column("sequence_id", sequence_ids)
            yield with_sequence_ids.append_column("offset", pa.array(offsets))

    key_cols = [col("row.doc_id"), col("row.piece")]
    # Hash pieces with a null doc_id by content, or they would all be skewed into one lane.
    lane_hash = xxhash64(*key_cols, when(key_cols[0].isNull(), xxhash64("row")))
    duplicate_window = Window.partitionBy("lane", *key_cols).orderBy(
        "row.length", xxhash64("row")
    )
    n_rounds = -(-PIECES_PER_LANE // open_bins)
    round_index = (pmod(F.hash(*key_cols), lit(n_rounds)) + col("copy")) % n_rounds
    sorted_pieces = (
        pieces.select(struct("*").alias("row"))
        .withColumn("lane", pmod(lane_hash, lit(lanes)))
        .repartition(tasks or lanes, "lane")
        .withColumn("copy", row_number().over(duplicate_window) - 1)
        .sortWithinPartitions(
            "lane", round_index, desc("row.length"), *key_cols, "copy"
        )
    )
    schema = (
        StructType([*sorted_pieces.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_pieces.mapInArrow(pack_batches, schema).select(
        "row.*", "sequence_id", "offset", "copy"
    )


def estimate_lanes_and_tasks(docs: DataFrame, capacity: int) -> tuple[int, int]:
    """Estimate the number of lanes and tasks from the row count and text size of ``docs``."""
    n_rows, total_bytes = docs.agg(
        count("*"), nvl(F.sum(octet_length("text")), lit(0))
    ).first()
    n_pieces = n_rows + total_bytes // (_TOKEN_BYTES * capacity)
    lanes = max(n_pieces // PIECES_PER_LANE, total_bytes // LANE_BYTES) + 1
    # Lanes are hash-partitioned across tasks, so with few lanes extra tasks reduce collisions.
    min_tasks = min(4 * lanes, 16 * docs.sparkSession.sparkContext.defaultParallelism)
    return lanes, max(min_tasks, (total_bytes + _ROW_BYTES * n_rows) // TASK_BYTES)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Split documents with ``tokenize_and_split`` and assign them to sequences with ``pack_pieces``.

    Every row is packed: duplicate rows are treated as repeats in the data mix, and a null
    ``doc_id`` is preserved. Null or empty text yields only ``end_id``; text longer than a sequence
    yields full sequences plus a remainder. Ties between equally good sequences go to the most
    recently used one. Empty input gives empty output. Other columns are not read.
    """
    pieces = tokenize_and_split(docs, tokenizer_path, end_id=end_id, capacity=capacity)
    lanes, tasks = estimate_lanes_and_tasks(docs, capacity)
    return pack_pieces(
        pieces, capacity=capacity, lanes=lanes, tasks=tasks, open_bins=open_bins
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one ``sequence_id, doc_ids, offsets, ids`` row per sequence."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
