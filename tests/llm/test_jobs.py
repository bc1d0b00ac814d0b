"""Tests for the corpus jobs, run with production settings on generated tables."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rooftally.crosscheck import render_sql
from rooftally.llm import jobs
from rooftally.llm.frames import limit_arrow_batch_size
from rooftally.llm.quartile_digest import compute_digest
from rooftally.llm.tokenizing import get_tokenizer_path
from tests.comparison import assert_matches_sql
from tests.llm.corpus import collect_by_id, words_of


def read_rows(data_dir, table_name):
    return (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id").to_pylist()
    )


def tokenize_documents(data_dir, vocab_file, end_id):
    encode = Tokenizer.from_file(get_tokenizer_path(vocab_file)).encode
    return {
        doc["doc_id"]: np.array(
            [*encode(doc["text"], add_special_tokens=False).ids, end_id], "<u4"
        )
        for doc in read_rows(data_dir, "documents")
    }


@pytest.mark.parametrize(
    "job",
    [
        jobs.line_dedup,
        jobs.substring_dedup,
        jobs.spelling_variants,
        jobs.exact_neighbours,
        jobs.source_divergence,
    ],
)
def test_job_matches_reference_sql(spark, medium_data, job):
    assert_matches_sql(job(spark, medium_data), render_sql(job.__name__), medium_data)


def test_mix_sources_meets_targets_without_python_udfs(spark, medium_data, plans_run):
    mix_pdf = jobs.mix_sources(spark, medium_data).checkpoint().toPandas()
    total_words = sum(
        len(words_of(doc["text"])) for doc in read_rows(medium_data, "documents")
    )
    source_stats = mix_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * total_words)
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert not any(
        node in plan for plan in plans_run for node in ("Python", "Arrow", "Pandas")
    )


def test_fingerprints_match_text_digests(spark, medium_data):
    docs = read_rows(medium_data, "documents")
    expected = {doc["doc_id"]: compute_digest(doc["text"].encode()) for doc in docs}
    assert dict(jobs.fingerprints(spark, medium_data).collect()) == expected


def test_token_files_round_trip_every_document(spark, medium_data):
    actual = collect_by_id(jobs.token_files(spark, medium_data))
    offset = 0
    for doc_id, ids in tokenize_documents(medium_data, "byte_bpe_50k.json", 0).items():
        assert actual.pop(doc_id) == (doc_id, offset, len(ids), zlib.crc32(ids))
        offset += len(ids)
    assert not actual


def test_packing_uses_near_minimum_sequence_count(spark, medium_data):
    packed = jobs.pack_sequences(spark, medium_data).collect()
    expected_pieces = {
        (
            doc_id,
            start // 4096,
            start,
            len(piece := ids[start : start + 4096]),
            zlib.crc32(piece),
        )
        for doc_id, ids in tokenize_documents(
            medium_data, "word_bpe_49k.json", 1
        ).items()
        for start in range(0, len(ids), 4096)
    }
    assert Counter(row[:5] for row in packed) == Counter(expected_pieces)
    assert (
        len({row.sequence_id for row in packed})
        < sum(row.length for row in packed) / 4096 + 3
    )


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(
    spark, large_data, tmp_path
):
    scored = collect_by_id(jobs.toxicity_scores(spark, large_data))
    labels = read_rows(large_data, "labels")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scored.items()
    )
    held_out = [label for label in labels if scored[label["doc_id"]].held_out]
    confusion = Counter(
        (label["toxic"], scored[label["doc_id"]].predicted) for label in held_out
    )
    assert (
        confusion[1, 1] > 10 * confusion[1, 0]
        and confusion[1, 1] > 30 * confusion[0, 1]
    )

    for label in held_out:
        label["toxic"] = 1 - label["toxic"]
    schema = pq.read_schema(f"{large_data}/labels.parquet")
    pq.write_table(pa.Table.from_pylist(labels, schema), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_data}/documents.parquet")
    assert collect_by_id(jobs.toxicity_scores(spark, str(tmp_path))) == scored


def test_embedding_neighbours_has_high_recall_for_every_twentieth_vector(
    spark, large_data
):
    table = pq.read_table(f"{large_data}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    dot_products = vectors[ids % 20 == 0] @ vectors.T
    expected = {
        (query_id, neighbour_id)
        for query_id, scores in zip(ids[ids % 20 == 0], dot_products)
        for neighbour_id in [n for n in ids[np.argsort(-scores)[:21]] if n != query_id][
            :20
        ]
    }
    actual = (
        jobs.embedding_neighbours(spark, large_data)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) > 0.97 * len(
        expected
    )


def test_arrow_batch_size_is_limited_unless_user_configured(spark, configure):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(config_key)
    limit_arrow_batch_size(spark)
    assert spark.conf.get(config_key) == str(4 << 20)
    configure({config_key: "32m"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(config_key) == "32m"
