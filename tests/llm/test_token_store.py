"""Tests for tokenization, grammar compression of token IDs and token store round trips."""

import tracemalloc
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from rooftally.llm import tokenizing
from rooftally.llm.grammar import compress
from rooftally.llm.token_store import TokenStore
from rooftally.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    deduplicate_texts_by_id,
)

VOCABULARY_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x02\x85\xa0\u2003\u3000,.'!sAéΣİ7中😀\u0301",
    *("  ", "the", "'ll", "<|endoftext|>"),
]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def forgetful_encoder(name):
    return Encoder(Path(get_tokenizer_path(name)).read_text(), slot_bits=4, pool_ids=64)


def reference_token_ids(text, name=VOCABULARY_FILE):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_segmented_encoding_matches_whole_text_encoding(name, texts):
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text, name) for text in texts]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
def test_encoder_handles_hash_collisions_across_chunks(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_key_hashes", lambda head, tail: head & 0)
    monkeypatch.setattr(tokenizing, "PORTION_BYTES", 16)
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text())
    texts = [
        "jntxbqdvaaaaaaab",
        "jgqdrpckoxjqahjc",
        "",
        "a",
        "a\0",
        "",
        generate_text(1, 200, 9),
    ]
    texts += [
        f"{'x' * length}{suffix}"
        for length in (7, 8, 14, 15, 16, 40)
        for suffix in "ab"
    ]
    for batch in [texts, *([text] for text in texts), ["".join(FRAGMENTS * 9), ""]]:
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == [reference_token_ids(text, name) for text in batch]


def test_encoder_peak_memory_is_bounded_for_long_text():
    encoder = Encoder(Path(get_tokenizer_path(VOCABULARY_FILE)).read_text())
    passage = f" {generate_text(0, 1000)}"
    text = pa.array([passage * 4000])
    tracemalloc.start()
    ids, _ = encoder.encode(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(ids, np.tile(reference_token_ids(passage), 4000))
    assert text.nbytes > 24 << 20 and peak_bytes < 2 * ids.nbytes + (40 << 20)


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    vocabulary = {"f": 0, " ": 1, "t": 2, "f ": 3}
    encoder = Encoder(Tokenizer(models.BPE(vocabulary, [("f", " ")])).to_str())
    assert encoder.encode(pa.array(["f t"]))[0].tolist() == [3, 2]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=300), st.data())
def test_grammar_range_decode_matches_input_slice(ids, data):
    grammar = compress(np.array(ids * 3, np.uint32), min_uses=2)
    start, stop = (data.draw(st.integers(0, 3 * len(ids) + 1)) for _ in range(2))
    assert grammar.decode().tolist() == ids * 3
    assert grammar.decode(start, stop).tolist() == (ids * 3)[start:stop]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=100), st.data())
def test_grammar_round_trips_with_different_read_and_write_chunk_sizes(ids, data):
    write_chunk_size, read_chunk_size = (
        data.draw(st.integers(min_size, 80)) for min_size in (8, 1)
    )
    grammar = compress(
        np.array(ids * 3, np.uint32), min_uses=2, part_ids=write_chunk_size
    )
    start, stop = (data.draw(st.integers(0, 3 * len(ids) + 1)) for _ in range(2))
    assert grammar.decode(part_ids=read_chunk_size).tolist() == ids * 3
    assert (
        grammar.decode(start, stop, read_chunk_size).tolist() == (ids * 3)[start:stop]
    )


def test_grammar_peak_memory_is_bounded_for_large_shard():
    ids = (np.random.default_rng(0).zipf(1.3, 10_000_000) % 50_000).astype(np.uint32)
    tracemalloc.start()
    grammar = compress(ids)
    decoded = grammar.decode()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(decoded, ids) and len(grammar.sequence) < 0.7 * len(ids)
    assert peak_bytes < 3 * ids.nbytes + (40 << 20)


def test_repetitive_input_compresses_to_few_rules_with_correct_lengths():
    for ids in (
        np.zeros(4096, np.uint32),
        np.tile(np.arange(16, dtype=np.uint32), 256),
    ):
        grammar = compress(ids)
        assert len(grammar.sequence) + len(grammar.rules) < 60
        symbol_lengths = np.append(np.ones(len(grammar.terminals)), grammar.lengths)
        assert np.array_equal(
            symbol_lengths[grammar.rules].sum(axis=1), grammar.lengths
        )
        assert symbol_lengths[grammar.sequence].sum() == 4096


def test_grammar_supports_symbols_beyond_uint16_range():
    ids = np.tile(np.random.default_rng(0).permutation(90_000).astype(np.uint32), 4)
    grammar = compress(ids)
    assert np.array_equal(grammar.decode(), ids) and len(grammar.sequence) < 1000


def assert_round_trip(store, texts):
    expected = {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in texts.items()
    }
    start_offsets = dict(
        zip(expected, accumulate(map(len, expected.values()), initial=0))
    )
    actual = collect_by_id(store.with_starts(store.documents()))
    assert {
        doc_id: np.frombuffer(row.ids, "<u4").tolist() for doc_id, row in actual.items()
    } == expected
    assert {doc_id: row.start for doc_id, row in actual.items()} == start_offsets
    assert all(row.n_tokens == len(row.ids) // 4 for row in actual.values())


def test_reads_documents_in_id_order_and_by_id_range(spark, tmp_path, many_partitions):
    texts = {3 * n: generate_text(n % 7, n) for n in range(120)}
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(
        documents(spark, list(texts.items())),
        get_tokenizer_path(VOCABULARY_FILE),
        end_id=0,
    )
    assert_round_trip(store, texts)
    rows_by_id = collect_by_id(store.documents())
    assert len({row.shard for row in rows_by_id.values()}) > 4
    for min_id, max_id in [(40, 200), (30, 30), (31, 32)]:
        expected = {
            doc_id: row
            for doc_id, row in rows_by_id.items()
            if min_id <= doc_id <= max_id
        }
        assert collect_by_id(store.documents(min_id, max_id)) == expected


def test_edge_case_rows(spark, tmp_path, odd_docs):
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(odd_docs, get_tokenizer_path(VOCABULARY_FILE), end_id=0)
    assert_round_trip(store, deduplicate_texts_by_id(EDGE_CASE_ROWS))


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, tmp_path, no_docs
):
    store = TokenStore(spark, str(tmp_path / "tokens"))
    assert_round_trip(
        store.write(no_docs, get_tokenizer_path(VOCABULARY_FILE), end_id=0), {}
    )
    with pytest.raises(AnalysisException):
        store.write(no_docs, get_tokenizer_path(VOCABULARY_FILE), end_id=0)
