"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, whatever the extra columns are named. Each result is
written as Parquet to shared storage and read back, so losing an executor only requires recomputing
part of one stage. Every stage returns an empty table for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from rooftally.llm import jobs
from rooftally.llm.frames import read_table, scratch_tables, stored
from rooftally.llm.line_dedup import drop_duplicate_lines
from rooftally.llm.mixing import apply_mix, plan_mix
from rooftally.llm.packing import pack_documents
from rooftally.llm.simhash import drop_near_duplicates
from rooftally.llm.tokenizing import get_tokenizer_path
from rooftally.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on ``docs`` and the ``labels`` table.

    Each row is scored independently on its full text, without truncation. A score equal to the
    threshold counts as toxic. Null and empty texts are kept, as are non-toxic rows that are
    duplicates or have a null ``doc_id``.
    """
    return drop_toxic(
        docs, jobs.fit_toxicity_model(docs, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near-duplicates of earlier lines and recompute ``n_chars``.

    The first occurrence of a line is kept. Texts and lines are compared without truncation.
    Documents that lose all their words are dropped; those that had none are left unchanged.
    The output has one row per ``doc_id``: null IDs are dropped, and duplicate IDs keep the
    maximum row.
    """
    cleaned = drop_duplicate_lines(docs, jobs.LINE_SIMILARITY_THRESHOLD)
    n_chars = coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each SimHash group.

    Null and empty texts form one group, and texts are fingerprinted without truncation. Rows with
    a null ``doc_id`` are dropped, and duplicate IDs keep the row with the maximum text.
    """
    return drop_near_duplicates(docs, **jobs.SIMHASH_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, emitting each row zero or more times.

    A null source is treated as its own source. Null and empty texts appear once per complete
    epoch, long texts are never split, and sampling ties go to the smaller ``doc_id``. Rows with a
    null ``doc_id`` are dropped, and duplicate IDs keep the row with the maximum text.
    """
    return apply_mix(docs, plan_mix(docs, **jobs.MIX_PARAMS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return chunks with their sequence positions.

    A null or empty text yields only the end token ID, and a long text spans several sequences.
    If a chunk fits several sequences equally well, it goes to the most recently used one. A null
    ``doc_id`` stays null.
    """
    return pack_documents(
        docs,
        get_tokenizer_path(jobs.PACKING_VOCABULARY),
        end_id=jobs.PACKING_END_ID,
        capacity=jobs.SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the final output.

    Each intermediate table is deleted as soon as the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as input_cleanup:
        for name, stage in intermediate_stages:
            with ExitStack() as output_cleanup:
                materialize = output_cleanup.enter_context(scratch_tables(spark, name))
                docs = materialize(stage(spark, docs, sf_dir))
                input_cleanup.close()
                input_cleanup.push(output_cleanup.pop_all())
        return stored(last_stage(spark, docs, sf_dir), last_name)
