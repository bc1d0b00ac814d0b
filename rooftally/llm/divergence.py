"""Term distribution distances between each language's sources, and each source's distinctive terms.

Texts are scanned once and aggregated into counts per language, source and term. Shares (relative
frequencies) are smoothed and stored as integer billionths, so results are exact and independent of
summation order.

Candidates for a source's distinctive terms come from a k-skyband, which needs only counts, and are
then ranked exactly. Pairwise distances are summed over bounded-size tiles, each covering one layer
(a hash bucket of terms) and one or two strips (hash buckets of sources). This avoids both a
self-join on term and a cross join of sources with terms they do not use.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from rooftally.llm.arrays import (
    coalesce_batches,
    factorize,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_start_mask,
)
from rooftally.llm.frames import (
    Materializer,
    limit_arrow_batch_size,
    scratch_tables,
    stored,
    estimate_num_partitions,
    text_bytes,
)
from rooftally.llm.skyband import MERGED_ROWS, Skyband
from rooftally.llm.words import iter_text_chunks, iter_batch_slices, split_words
from rooftally.operators.joins import broadcast_if_few

SHARE_SCALE = 10**9
# Target tile size: sources per strip (a tile spans up to two strips), and terms per source.
STRIP_SOURCES, TERMS_PER_SOURCE = 128, 32
_ROWS_PER_TASK = 1_000_000
_COUNT_BATCH_BYTES = 4 << 20
_GROUP = ["lang", "source"]
_TILE = ["lang", "layer", "strips"]


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    strip_sources: int = STRIP_SOURCES,
    merged_rows: int = MERGED_ROWS,
) -> DataFrame:
    """Return two rankings per language and source, as ``lang, source, part, item, value, rank``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its documents.
    For a source with N occurrences of those, a term occurring ``count`` times (possibly 0) has share
    ``1 + floor(10**9 * (count + smoothing) / (N + smoothing * V))``; likewise for the whole language.

    In part ``pair`` the items are the language's other sources, and the value is the L1 distance
    between the two sources' shares, or 0 if the vocabulary is empty. In part ``term`` the items are
    the ``top_terms`` terms used by the source whose share most exceeds their share in the language.
    Ranks start at 1 in descending order of value; ties are broken by item in UTF-8 byte order.

    A null text, language or source is treated as an empty string, and sources without terms are
    still compared. Texts are never truncated. Every row counts as a document, including duplicates.
    Empty input gives empty output. Other columns are not read.
    """
    if smoothing < 1 or top_terms < 1:
        raise ValueError("Smoothing and the number of terms must be at least 1")
    with scratch_tables(docs.sparkSession, "divergence") as materialize:
        vocab_counts, source_stats = _count_vocabulary_terms(
            docs, min_documents, materialize
        )
        skyband = Skyband(
            _GROUP, high="count", low="lang_count", name="term", k=top_terms
        )
        excess_share = _smoothed_share("count", "total", smoothing) - _smoothed_share(
            "lang_count", "lang_total", smoothing
        )
        terms = (
            skyband.of(vocab_counts, materialize, merged_rows)
            .join(source_stats, _GROUP)
            .select(
                *_GROUP,
                col("term").cast("string").alias("item"),
                excess_share.alias("value"),
            )
            .filter("value > 0")
        )
        terms = _rank_items(terms, "term").filter(col("rank") <= top_terms)
        pairs = _rank_items(
            _distances(vocab_counts, source_stats, smoothing, strip_sources), "pair"
        )
        return stored(pairs.union(terms), "source-divergence")


def count_terms(docs: DataFrame) -> DataFrame:
    """Return term and document frequencies as ``lang, source, term, count, documents``.

    A term is a maximal run of ASCII letters and non-ASCII characters, with A-Z lower-cased. Terms
    are returned as UTF-8 bytes.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, 4 * _COUNT_BATCH_BYTES):
            # Texts from one source share terms, so pre-aggregating them together emits fewer rows.
            batch = batch.sort_by([(key, "ascending") for key in _GROUP])
            for chunk in iter_batch_slices(batch["text"], _COUNT_BATCH_BYTES):
                yield from _count_terms_in_chunk(batch[chunk]).to_batches()

    limit_arrow_batch_size(docs.sparkSession)
    schema = "lang string, source string, term binary, count long, documents long"
    return (
        docs.select(*_group_columns(), text_bytes(col("text")).alias("text"))
        .mapInArrow(count_partition, schema)
        .groupBy(*_GROUP, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )


def _count_vocabulary_terms(
    docs: DataFrame, min_documents: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each source's vocabulary term ``count`` with ``lang_count``, and per-source statistics.

    The statistics are the source's ``total`` and its language's ``lang_total``, ``terms`` and ``sources``.
    """
    counts = materialize(count_terms(docs))
    vocabulary = materialize(
        counts.groupBy("lang", "term")
        .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    # Use a sort-merge join: the vocabulary grows with the corpus and is far larger in memory than on disk.
    vocab_counts = materialize(
        counts.drop("documents").join(vocabulary.hint("merge"), ["lang", "term"])
    )
    source_totals = materialize(
        docs.select(*_group_columns(), lit(0).cast("long").alias("count"))
        .unionByName(vocab_counts.select(*_GROUP, "count"))
        .groupBy(*_GROUP)
        .agg(F.sum("count").alias("total"))
    )
    language_stats = materialize(
        source_totals.unionByName(vocabulary.select("lang"), allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.sum("total").alias("lang_total"),
            count_if(col("source").isNull()).alias("terms"),
            count("source").alias("sources"),
        )
    )
    return vocab_counts, broadcast_if_few(
        materialize(source_totals.join(broadcast_if_few(language_stats), "lang"))
    )


def _distances(
    vocab_counts: DataFrame, source_stats: DataFrame, smoothing: int, strip_sources: int
) -> DataFrame:
    """Return L1 distances as ``lang, source, item, value`` for each ordered source pair in a language."""
    terms_per_tile = TERMS_PER_SOURCE * least("sources", lit(2 * strip_sources))
    num_layers = greatest(ceil(col("terms") / terms_per_tile), lit(1))
    num_strips = ceil(col("sources") / strip_sources)
    term_rows = vocab_counts.join(source_stats, _GROUP).withColumn(
        "layer", pmod(xxhash64("term"), num_layers)
    )
    # A null-term row adds each source to every layer and carries its default share for unused terms.
    source_rows = source_stats.withColumn(
        "layer", explode(sequence(lit(0), num_layers - 1))
    )
    source_strip = pmod(xxhash64("source"), num_strips)
    other_strip = col("other")
    tiled = (
        term_rows.unionByName(
            source_rows.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .withColumn("other", explode(sequence(lit(0), num_strips - 1)))
        .select(
            *_GROUP,
            "term",
            "layer",
            _smoothed_share("count", "total", smoothing).alias("share"),
            when(col("layer") == 0, col("terms")).otherwise(0).alias("terms"),
            source_strip.alias("strip"),
            (
                least(source_strip, other_strip) * num_strips
                + greatest(source_strip, other_strip)
            ).alias("strips"),
            (source_strip == other_strip).alias("is_single"),
        )
    )
    max_replication = source_stats.agg(F.max(num_strips)).first()[0] or 0
    num_partitions = estimate_num_partitions(
        vocab_counts.sparkSession,
        vocab_counts.count() * max_replication,
        _ROWS_PER_TASK,
    )
    return (
        tiled.repartition(num_partitions, *_TILE)
        .groupBy(*_TILE)
        .applyInArrow(
            _compute_tile_distances,
            "lang string, source string, item string, value long",
        )
        .groupBy(*_GROUP, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute a tile's partial distances between sources within its strip, or across its two strips.

    The first layer contributes the baseline distance, as if neither source used any term. Each
    layer then adds a correction for those of its terms that either source does use.
    """
    source_rows, term_rows = (
        tile.filter(predicate(tile["term"])) for predicate in (pc.is_null, pc.is_valid)
    )
    default_shares = np.asarray(source_rows["share"])
    source_ids = np.asarray(
        pc.index_in(term_rows["source"], source_rows["source"]), np.int64
    )
    unique_terms, term_ids = factorize(term_rows["term"])
    shares = np.tile(default_shares, (len(unique_terms), 1))
    shares[term_ids, source_ids] = term_rows["share"]

    baseline = np.abs(default_shares[:, None] - default_shares)
    corrections = np.zeros_like(baseline)
    is_counted = np.zeros(shares.shape, bool)
    split_points = lengths_to_offsets(
        np.bincount(source_ids, minlength=len(source_rows))
    )[1:-1]
    for source_idx, used_terms in enumerate(
        np.split(term_ids[np.argsort(source_ids, kind="stable")], split_points)
    ):
        deltas = (
            np.abs(shares[used_terms] - shares[used_terms, source_idx, None])
            - baseline[source_idx]
        )
        corrections[source_idx] = deltas.sum(axis=0, where=~is_counted[used_terms])
        is_counted[used_terms, source_idx] = True

    distances = tile["terms"][0].as_py() * baseline + corrections + corrections.T
    group_ids = (
        np.arange(len(source_rows))
        if tile["is_single"][0].as_py()
        else np.asarray(source_rows["strip"])
    )
    source_idx, other_idx = np.nonzero(group_ids[:, None] != group_ids)
    pairs = (
        source_rows.select(_GROUP)
        .take(source_idx)
        .append_column("item", source_rows["source"].take(other_idx))
    )
    return pairs.append_column("value", pa.array(distances[source_idx, other_idx]))


def _count_terms_in_chunk(docs: pa.RecordBatch) -> pa.Table:
    """Compute ``count_terms`` for a batch sorted by source, or for one document of any length."""
    if len(docs) > 1:
        return _count_terms_in_texts(docs, docs["text"])
    chunks = iter_text_chunks(docs["text"][0].as_buffer(), _is_term_delimiter)
    counts = pa.concat_tables(
        _count_terms_in_texts(docs, pa.array([chunk])) for chunk in chunks
    )
    grouped = counts.group_by([*_GROUP, "term"], use_threads=False)
    merged = grouped.aggregate([("count", "sum"), ("documents", "max")])
    return merged.rename_columns({"count_sum": "count", "documents_max": "documents"})


def _count_terms_in_texts(docs: pa.RecordBatch, texts: pa.Array) -> pa.Table:
    words = split_words(texts, _is_term_delimiter)
    unique_terms, term_ids = factorize(
        pc.ascii_lower(words.as_array().view(pa.string())).view(pa.binary())
    )
    term_doc_keys = np.sort(
        term_ids.astype(np.int64) << 32 | lengths_to_run_ids(np.diff(words.firsts))
    )
    key_starts = np.flatnonzero(run_start_mask(term_doc_keys))
    term_ids = term_doc_keys[key_starts] >> 32
    doc_ids = term_doc_keys[key_starts] & 0xFFFFFFFF
    group_ids = np.cumsum(run_start_mask(*(factorize(docs[key])[1] for key in _GROUP)))
    group_starts = np.flatnonzero(run_start_mask(term_ids, group_ids[doc_ids]))
    count_columns = {
        "term": unique_terms.take(term_ids[group_starts]),
        "count": np.diff(key_starts[group_starts], append=len(term_doc_keys)),
        "documents": np.diff(group_starts, append=len(key_starts)),
    }
    return pa.table(
        {key: docs[key].take(doc_ids[group_starts]) for key in _GROUP} | count_columns
    )


def _is_term_delimiter(data: np.ndarray) -> np.ndarray:
    return (data < 0x80) & ((data | 0x20) - np.uint8(ord("a")) >= 26)


def _smoothed_share(count_col: str, total_col: str, smoothing: int) -> Column:
    """Compute a smoothed share, using a decimal because counts of about nine billion overflow 64 bits."""
    numerator = f"CAST(`{count_col}` + {smoothing:d} AS DECIMAL(20)) * {SHARE_SCALE}"
    return expr(
        f"1 + ({numerator}) DIV ({total_col} + {smoothing:d} * terms + IF(terms = 0, 1, 0))"
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*_GROUP).orderBy(desc("value"), "item"))
    return items.select(
        *_GROUP, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _group_columns() -> list[Column]:
    return [coalesce(col(key).cast("string"), lit("")).alias(key) for key in _GROUP]
