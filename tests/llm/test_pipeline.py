"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    deduplicate_texts_by_id,
)

# Synthetic toxic text for this test.
TOXIC_TEXT = "idiot loser scum pathetic"
SHARED_LINE = generate_text("shared", 15)
CORPUS = [
    *((n, f"{generate_text(n, 40)}\n{SHARED_LINE}", "ab"[n % 2]) for n in range(20)),
    (20, f"{generate_text(20, 30)} {TOXIC_TEXT}", "a"),
    (21, generate_text(0, 40), "a"),
    # Same words with different line breaks, so only SimHash detects the duplicate.
    (22, generate_text(22, 40, line_words=20), "a"),
    (23, generate_text(22, 40, line_words=7), "b"),
]


def make_data_dir(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(row[0], 1, int(TOXIC_TEXT in row[1])) for row in rows]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    stage_inputs, intermediate_files = {}, []

    def spy_on_stage(name, stage):
        def run(spark, docs, data_dir):
            assert not any(
                Path(urlparse(file).path).exists() for file in intermediate_files
            )
            intermediate_files.extend(docs.inputFiles() if stage_inputs else [])
            stage_inputs[name] = docs.checkpoint()
            return stage(spark, docs, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    packed = corpus_pipeline.run(
        spark, make_data_dir(spark, tmp_path, CORPUS)
    ).collect()
    assert not Path(urlparse(intermediate_files[-1]).path).exists()
    assert len({str(docs.dtypes) for docs in stage_inputs.values()}) == 1

    assert collect_by_id(stage_inputs["line_dedup"]).keys() == set(range(24)) - {20}
    line_deduped = collect_by_id(stage_inputs["simhash_near_dedup"])
    assert line_deduped.keys() == set(range(24)) - {20, 21}
    assert [n for n, doc in line_deduped.items() if SHARED_LINE in doc.text] == [0]
    assert all(doc.n_chars == len(doc.text) for doc in line_deduped.values())
    assert collect_by_id(stage_inputs["mixing"]).keys() == set(range(24)) - {20, 21, 23}

    # Source a (455 words) gets two epochs, leaving b a budget of 372.5 words, or nine documents.
    copy_counts = Counter(row.doc_id for row in stage_inputs["packing"].collect())
    assert Counter((n % 2, count) for n, count in copy_counts.items()) == {
        (0, 2): 11,
        (1, 1): 9,
    }
    assert Counter(row.doc_id for row in packed) == copy_counts


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, odd_docs, name, stage):
    result = stage(spark, odd_docs, make_data_dir(spark, tmp_path, []))
    output_counts = Counter(row.doc_id for row in result.collect())
    input_counts = Counter(row[0] for row in EDGE_CASE_ROWS)
    unique_ids = deduplicate_texts_by_id(EDGE_CASE_ROWS).keys()
    if name == "packing":
        assert (
            output_counts >= input_counts
            and output_counts.keys() == input_counts.keys()
        )
        return
    assert result.dtypes == odd_docs.dtypes
    if name == "mixing":
        assert output_counts.keys() == unique_ids and max(output_counts.values()) == 2
    else:
        dropped_ids = {"line_dedup": {8}, "simhash_near_dedup": {2, 3, 8}}
        assert output_counts == (
            Counter(unique_ids - dropped_ids[name])
            if name in dropped_ids
            else input_counts
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, make_data_dir(spark, tmp_path, [])).collect() == []
    )
