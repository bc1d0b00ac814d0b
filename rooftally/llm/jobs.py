"""Jobs that run the corpus operators with production settings, given a session and data directory.

The directory contains ``documents.parquet`` and, for some jobs, ``labels.parquet``,
``findings.parquet`` or ``embeddings.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from rooftally.llm.divergence import audit_sources
from rooftally.llm.exact_search import PivotIndex, quantize_vectors
from rooftally.llm.frames import read_table
from rooftally.llm.line_dedup import dedupe_lines
from rooftally.llm.mixing import plan_mix
from rooftally.llm.neighbour_graph import find_nearest_neighbours, filter_valid_vectors
from rooftally.llm.packing import (
    tokenize_and_split,
    estimate_lanes_and_tasks,
    pack_pieces,
)
from rooftally.llm.quartile_digest import digest_documents
from rooftally.llm.secret_scan import fit_scanner, frequent_words
from rooftally.llm.simhash import near_duplicate_groups
from rooftally.llm.spelling import group_variants, extract_words
from rooftally.llm.substring_dedup import remove_repeated_passages
from rooftally.llm.token_store import TokenStore
from rooftally.llm.tokenizing import get_tokenizer_path
from rooftally.llm.toxicity import ToxicityModel, fit_toxicity
from rooftally.workspace import new_output_path

MIX_PARAMS = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096
LINE_SIMILARITY_THRESHOLD = 0.8
WINDOW_WORDS = 20
TOXICITY_THRESHOLD = 0.5
NUM_FOLDS = 5
NEIGHBOURS, QUERY_EVERY = 20, 20
EXACT_NEIGHBOURS = 5
EXACT_QUERY_EVERY = 50
INTEGER_SCALE = 256
SPELLING_PARAMS = {"min_length": 6, "min_count": 5, "dominance": 5}
AUDIT_PARAMS = {"min_documents": 30, "smoothing": 5, "top_terms": 50}


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times each document is sampled in a data mix 1.5 times the corpus size."""
    return plan_mix(read_table(spark, data_dir, "documents"), **MIX_PARAMS)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return dedupe_lines(
        read_table(spark, data_dir, "documents"), LINE_SIMILARITY_THRESHOLD
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )


def secret_findings(
    spark: SparkSession, data_dir: str, findings: DataFrame | None = None
) -> DataFrame:
    """Scan each document for secrets with a forest classifier trained on labelled ``findings``.

    ``findings`` defaults to the table of that name in ``data_dir``.
    """
    docs = read_table(spark, data_dir, "documents")
    findings = read_table(spark, data_dir, "findings") if findings is None else findings
    return fit_scanner(findings, frequent_words(docs)).scan(docs)


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quartile digest, a locality-sensitive hash of its text."""
    return digest_documents(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids; read back each document's offset and checksum."""
    store = TokenStore(spark, new_output_path(spark, "tokens")).write(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(STORE_VOCABULARY),
        end_id=STORE_END_ID,
    )
    documents = store.with_starts(_with_checksum(store.documents()))
    return documents.select("doc_id", "start", "n_tokens", "ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_toxicity_model(docs, data_dir).score(col("text"))
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages; return word counts, removed spans and the remaining text's hash."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), WINDOW_WORDS
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest, "removed_spans")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences; return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs,
        get_tokenizer_path(PACKING_VOCABULARY),
        end_id=PACKING_END_ID,
        capacity=SEQUENCE_TOKENS,
    )
    num_lanes, num_tasks = estimate_lanes_and_tasks(docs, SEQUENCE_TOKENS)
    return pack_pieces(
        _with_checksum(pieces),
        capacity=SEQUENCE_TOKENS,
        lanes=num_lanes,
        tasks=num_tasks,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours, by inner product, of every 20th embedding."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(vectors, queries, NEIGHBOURS)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours, by inner product, of every 50th embedding.

    Embeddings are first quantized in steps of 1/256.
    """
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"), INTEGER_SCALE)
    queries = vectors.filter(col("vec_id") % EXACT_QUERY_EVERY == 0)
    return PivotIndex.build(vectors, EXACT_NEIGHBOURS).search(queries)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word of the corpus to a much more frequent spelling at edit distance 1, if any."""
    words_df = extract_words(
        read_table(spark, data_dir, "documents"), SPELLING_PARAMS["min_length"]
    )
    return group_variants(words_df, **SPELLING_PARAMS)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's divergence from others in its language and its most overused terms."""
    return audit_sources(read_table(spark, data_dir, "documents"), **AUDIT_PARAMS)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` with the labels in ``data_dir``, holding out one fifth."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
