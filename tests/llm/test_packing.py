"""Tests for bounded-space best-fit bin packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rooftally.llm import packing
from rooftally.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from rooftally.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents

VOCABULARY_FILE = "word_bpe_49k.json"


def reference_best_fit(lengths, capacity, max_open_bins):
    """Yield ``(bin_id, offset)`` for each length using a linear scan of the open bins.

    Open bins are stored as ``[free_space, bin_id]``, most recently used first.
    """
    bins, next_bin_id = [], 0
    for length in lengths:
        best_bin = min(
            (b for b in bins if b[0] >= length), key=lambda b: b[0], default=None
        )
        if best_bin:
            bins.remove(best_bin)
        else:
            best_bin = [capacity, next_bin_id]
            next_bin_id = next_bin_id + 1
        yield best_bin[1], capacity - best_bin[0]
        if best_bin[0] > length:
            if len(bins) == max_open_bins:
                bins.remove(min(bins, key=lambda b: b[0]))
            bins.insert(0, [best_bin[0] - length, best_bin[1]])


def get_sequence_lengths(rows, capacity):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return lengths


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_bitset_bin_selection_matches_linear_scan(open_bins):
    lengths = random.Random(open_bins).choices(range(1, 101), k=2000)
    packer = BestFitPacker(100, open_bins)
    assert list(map(packer.place, lengths)) == list(
        reference_best_fit(lengths, 100, open_bins)
    )


def test_packer_rejects_piece_exceeding_bin_capacity():
    with pytest.raises(ValueError):
        BestFitPacker(10, 2).place(11)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, 0, min(int(rng.lognormvariate(6.5, 1)) + 1, 4096)) for n in range(12_000)
    ]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    single_partition_rows, multi_partition_rows = (
        sorted(pack_pieces(pieces.repartition(n), capacity=4096, lanes=3).collect())
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    lengths = get_sequence_lengths(single_partition_rows, 4096)
    assert len(lengths) < 1.005 * sum(lengths.values()) / 4096


def test_lanes_scale_with_input_size_and_share_tasks(spark):
    long_docs = spark.range(100).selectExpr("repeat('a', 1000000) AS text")
    assert packing.estimate_lanes_and_tasks(long_docs, 4096)[0] == 3
    num_lanes, num_tasks = packing.estimate_lanes_and_tasks(
        spark.range(10**8).selectExpr("'a' AS text"), 4096
    )
    assert (
        num_lanes == 10**8 // packing.PIECES_PER_LANE + 1 and num_tasks < num_lanes / 4
    )


def test_only_documents_exceeding_capacity_are_split(spark):
    docs = documents(spark, ["a " * 7, "a " * 8, "a " * 15])
    packed = pack_documents(
        docs, get_tokenizer_path(VOCABULARY_FILE), end_id=1, capacity=8
    )
    actual = sorted(packed.select("doc_id", "piece", "start", "length").collect())
    assert actual == [
        (0, 0, 0, 8),
        (1, 0, 0, 8),
        (1, 1, 8, 1),
        (2, 0, 0, 8),
        (2, 1, 8, 8),
    ]


def test_packing_preserves_all_tokens_of_edge_case_rows(odd_docs):
    path = get_tokenizer_path(VOCABULARY_FILE)
    packed = pack_documents(odd_docs, path, end_id=1, capacity=512)
    rows = packed.collect()
    encode = Tokenizer.from_file(path).encode
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.update(
            (doc_id, s, ids[s : s + 512].tobytes()) for s in range(0, len(ids), 512)
        )
    assert Counter((row.doc_id, row.start, row.ids) for row in rows) == expected
    assert len({(row.doc_id, row.piece, row["copy"]) for row in rows}) == len(rows)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert {n: len(ids) // 4 for n, ids in sequences.items()} == get_sequence_lengths(
        rows, 512
    )
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )


def test_packing_handles_empty_input(no_docs):
    assert pack_documents(
        no_docs, get_tokenizer_path(VOCABULARY_FILE), end_id=1, capacity=8
    ).isEmpty()
