"""Near-duplicate line removal using an exact set-similarity join.

1. Count word frequencies across the corpus to define the order of words within a line.
2. Deduplicate lines by SHA-256, keeping the earliest. Exact duplicates never reach the join.
3. Group lines that share a prefix word and apply the length, position and bitmap filters to the
   pairs. One earlier match is enough to remove a line, so each line emits only its best candidate
   per word, and that pair's Jaccard similarity is verified on the texts.
4. Verify the lines that are still unresolved against all their remaining candidates, using the
   blocking plan from ``line_meetings``.

To limit skew, steps 3 and 4 both split hot prefix words into cells of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    pmod,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rooftally.llm import line_filters
from rooftally.llm.arrays import coalesce_batches
from rooftally.llm.frames import (
    Materializer,
    select_id_and_text,
    deduplicate_by_key,
    scratch_tables,
    stored,
    estimate_num_partitions,
    wrap_in_struct,
)
from rooftally.llm.line_filters import (
    INDEXED,
    PAIR_SCHEMA,
    PROBES,
    SIGNATURE_SCHEMA,
    SPLIT,
)
from rooftally.llm.line_meetings import LineBlocker, assign_grid_cells
from rooftally.llm.tallies import (
    hash_bits_for_rows,
    hash_bits_for_words,
    look_up,
    count_hashes,
)
from rooftally.llm.words import WORD_PATTERN, split_batches
from rooftally.operators.columns import compute_once
from rooftally.operators.joins import broadcast_if_few

# Approximate number of lines per cell when comparing lines that share a word.
LINES_PER_CELL = 512
_ENTRIES_PER_TASK = 500_000
_BUCKETS_PER_TASK = 4
_PACK_BATCH_BYTES = 1 << 20
_LINE_KEYS = ["doc_id", "line_no"]


def dedupe_lines(
    docs: DataFrame, threshold: float = 0.8, cell_lines: int = LINES_PER_CELL
) -> DataFrame:
    """Remove near-duplicate lines and return ``doc_id, text, n_lines, removed_lines``.

    Lines are split on line feeds and numbered from 0. A line is removed if the Jaccard similarity
    between its word set and that of any earlier line is at least ``threshold``. Lines are ordered
    by ``doc_id``, then line number. Comparisons use the original input, so the earlier line may
    itself be removed. Exact duplicates are detected by SHA-256, all others by their word sets.

    Lines without words are never removed. A null text stays null and has no lines. Texts and lines
    are never truncated. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id`` (see ``deduplicate_by_key``). Empty input gives empty output. Other columns are not
    read.
    """
    return _remove_duplicate_lines(
        docs.select("doc_id", "text"), threshold, cell_lines
    ).drop("row")


def drop_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Apply ``dedupe_lines`` to the text of ``docs``, dropping documents that lose every word."""
    deduplicated = _remove_duplicate_lines(docs, threshold, LINES_PER_CELL)
    return (
        deduplicated.filter(
            (size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
        )
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _remove_duplicate_lines(
    docs: DataFrame, threshold: float, cell_lines: int
) -> DataFrame:
    """Return the ``dedupe_lines`` columns plus the full input row as the struct ``row``."""
    if not 0.001 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.001 and 1")
    docs = deduplicate_by_key(docs)
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    word_counts = count_hashes(
        texts, line_filters.word_hashes, hash_bits_for_words(texts)
    )
    freq_classes = spark.sparkContext.broadcast(
        line_filters.bucketize_frequencies(word_counts)
    )
    with scratch_tables(spark, "lines") as materialize:
        ratio = Fraction(threshold).limit_denominator(1000)
        retained = _LineSimilarityJoin(
            texts, freq_classes, ratio, cell_lines, materialize
        ).surviving_lines()
        df = wrap_in_struct(docs).join(
            stored(retained, "surviving-lines"), "doc_id", "left"
        )
    df = compute_once(df, lines=coalesce(split("row.text", "\n"), array()))

    def get_line(line_no: Column) -> Column:
        return get("lines", line_no)

    line_nos = transform("lines", lambda _, line_no: line_no)
    not_retained = array_except(line_nos, coalesce("surviving", array()))
    df = compute_once(
        df,
        removed_lines=F.filter(not_retained, lambda n: get_line(n).rlike(WORD_PATTERN)),
    )
    deduplicated_text = array_join(
        transform(array_except(line_nos, "removed_lines"), get_line), "\n"
    )
    text = when(size("removed_lines") > 0, deduplicated_text).otherwise(col("row.text"))
    return df.select(
        "doc_id",
        text.alias("text"),
        size("lines").alias("n_lines"),
        "removed_lines",
        "row",
    )


@dataclass(frozen=True)
class _LineSimilarityJoin:
    """Jaccard similarity self-join over the lines of ``texts``."""

    texts: DataFrame
    classes: Broadcast
    threshold: Fraction
    cell_lines: int
    store: Materializer

    def surviving_lines(self) -> DataFrame:
        """Return ``doc_id, surviving``: the numbers of lines with words and no earlier match."""
        distinct_lines = self._distinct_lines()
        best_candidates = self.store(self._leads(distinct_lines).distinct())
        candidate_lines = self._suspects(best_candidates)
        duplicates = self.store(self._verified(best_candidates, candidate_lines))
        duplicates = self._settle(candidate_lines, duplicates)

        flagged = distinct_lines.select(*_LINE_KEYS, lit(False).alias("gone")).union(
            duplicates.select(*_LINE_KEYS, lit(True))
        )
        removed_line_nos = collect_list(when(col("gone"), col("line_no")))
        return flagged.groupBy("doc_id").agg(
            array_except(collect_list("line_no"), removed_line_nos).alias("surviving")
        )

    def _distinct_lines(self) -> DataFrame:
        """Return the signature of each distinct line, keyed by its first occurrence."""
        freq_classes = self.classes
        threshold = self.threshold
        rare_cutoff = self.cell_lines

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lines in split_batches(map(line_filters.split_lines, batches)):
                signatures = line_filters.with_signatures(
                    lines, freq_classes.value, threshold, rare_cutoff
                )
                digests = line_filters.compute_line_digests(signatures)
                yield signatures.drop_columns(["text", "further"]).append_column(
                    "digest", digests
                )

        schema = f"doc_id long, line_no int, {SIGNATURE_SCHEMA}, digest binary"
        signatures = self.texts.mapInArrow(compute_signatures, schema)
        earliest = F.min(struct(*_LINE_KEYS, "size", "prefix", "rare", "bitmap"))
        distinct_lines = signatures.groupBy("digest").agg(earliest.alias("line"))
        return self.store(distinct_lines.select("line.*"))

    def _suspects(self, best_candidates: DataFrame) -> DataFrame:
        """Return the text, signature and ``unsettled`` flag of each line that may have a match."""
        freq_classes = self.classes
        threshold = self.threshold
        rare_cutoff = self.cell_lines
        candidate_keys = best_candidates.groupBy(*_LINE_KEYS).agg(
            F.max("unsettled").alias("unsettled")
        )
        # Prefilter on hashed line IDs to drop most non-candidates at read time, before the join.
        counts = count_hashes(
            best_candidates.select(_LINE_KEYS),
            lambda lines: [line_filters.hash_line_ids(lines)],
            hash_bits_for_rows(candidate_keys),
        )
        candidate_filter = best_candidates.sparkSession.sparkContext.broadcast(
            counts > 0
        )

        def prefilter_lines(docs: pa.RecordBatch) -> pa.RecordBatch:
            lines = line_filters.split_lines(docs)
            return lines.filter(
                look_up(candidate_filter.value, line_filters.hash_line_ids(lines))
            )

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lines in split_batches(map(prefilter_lines, batches)):
                yield line_filters.with_signatures(
                    lines, freq_classes.value, threshold, rare_cutoff
                )

        schema = f"doc_id long, line_no int, text binary, {SIGNATURE_SCHEMA}, further array<int>"
        return self.store(
            self.texts.mapInArrow(compute_signatures, schema).join(
                candidate_keys, _LINE_KEYS
            )
        )

    def _leads(self, lines: DataFrame) -> DataFrame:
        """Run ``find_best_candidates`` on ``lines``, assigning each to one cell per prefix word."""
        threshold = self.threshold
        # Only words that are frequent in the corpus can be hot keys, so only those are counted.
        frequent_words = _explode_frequent_words(lines)
        cell_counts = frequent_words.groupBy("word").agg(
            ceil(count("*") / self.cell_lines).alias("cells")
        )
        hot_words = broadcast_if_few(self.store(cell_counts.filter("cells > 1")))

        role = lit(PROBES | INDEXED)
        entries = _build_entries(
            lines, F.slice("prefix", 1, "rare"), lit(0), lit(0), role
        ).union(
            _build_entries(
                frequent_words.join(hot_words, "word", "left"),
                array("word"),
                col("position"),
                pmod(xxhash64(*_LINE_KEYS, "word"), coalesce("cells", lit(1))),
                role + when(col("cells").isNotNull(), SPLIT).otherwise(0),
            )
        )
        num_entries = (
            lines.agg(F.sum(col("size") * float(1 - threshold) + 1)).first()[0] or 0
        )
        return (
            _parcels(entries, int(num_entries))
            .groupBy("lot")
            .applyInArrow(
                lambda packed_entries: line_filters.find_best_candidates(
                    packed_entries, threshold
                ),
                f"{PAIR_SCHEMA}, unsettled boolean",
            )
        )

    def _settle(self, candidate_lines: DataFrame, duplicates: DataFrame) -> DataFrame:
        """Extend ``duplicates`` with every unresolved line that matches an earlier candidate."""
        blocker = LineBlocker(self.threshold, self.cell_lines, self.store)
        prev_max_rows = None
        while True:
            unresolved = candidate_lines.filter("unsettled").join(
                duplicates, _LINE_KEYS, "left_anti"
            )
            probes = self.store(unresolved.drop("text"))
            assignments = blocker.first_visits(probes, candidate_lines)
            grid = blocker.grid(assignments)
            max_rows = grid.agg(F.max("rows")).first()[0]
            if max_rows is None:
                return duplicates
            if (
                max_rows == 1
                or prev_max_rows is not None
                and 2 * max_rows > prev_max_rows
            ):
                pairs = self._all_candidates([*blocker.cheapest(assignments, grid)])
                return duplicates.union(self._verified(pairs, candidate_lines))
            # The earliest line in each cell of a hot word is still unresolved. Compare those first.
            new_duplicates = self._verified(self._leads(probes), candidate_lines)
            duplicates = self.store(duplicates.union(new_duplicates))
            prev_max_rows = max_rows

    def _all_candidates(
        self, blocking_plans: list[tuple[DataFrame, DataFrame]]
    ) -> DataFrame:
        """Return the filtered (probe, earlier line) pairs for the given assignments and grids."""
        threshold = self.threshold

        def find_pairs(
            packed_entries: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from line_filters.iter_candidate_pairs(
                pa.Table.from_batches(packed_entries), threshold
            )

        entry_cols = array(F.hash("key")), col("skipped"), col("cell"), col("role")
        entries = reduce(
            DataFrame.union,
            (
                _build_entries(assign_grid_cells(*plan), *entry_cols)
                for plan in blocking_plans
            ),
        )
        num_entries = sum(
            grid.agg(F.sum("entries")).first()[0] or 0 for _, grid in blocking_plans
        )
        return (
            _parcels(entries, num_entries)
            .groupBy("lot")
            .applyInArrow(find_pairs, PAIR_SCHEMA)
        )

    def _verified(self, pairs: DataFrame, candidate_lines: DataFrame) -> DataFrame:
        """Return the later line of each pair whose exact Jaccard similarity meets the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()

        def is_similar(left: bytes, right: bytes) -> bool:
            left = set(left.split())
            right = set(right.split())
            return len(left & right) * (numerator + denominator) >= numerator * (
                len(left) + len(right)
            )

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                texts = (batch[name].to_pylist() for name in ("text", "earlier_text"))
                yield batch.select(_LINE_KEYS).filter(
                    pa.array(map(is_similar, *texts), pa.bool_())
                )

        earlier_keys = [f"earlier_{name}" for name in _LINE_KEYS]
        texts = candidate_lines.select(*_LINE_KEYS, "text")
        # Drop self-pairs, which occur when two words of a line collide on their truncated hash.
        non_self_pairs = pairs.filter(
            "earlier_doc_id < doc_id OR earlier_line_no < line_no"
        )
        return (
            non_self_pairs.select(*_LINE_KEYS, *earlier_keys)
            .distinct()
            .join(texts, _LINE_KEYS)
            .join(texts.toDF(*earlier_keys, "earlier_text"), earlier_keys)
            .mapInArrow(verify_pairs, "doc_id long, line_no int")
        )


def _explode_frequent_words(lines: DataFrame) -> DataFrame:
    """Return one row per non-rare prefix ``word``, with its ``position`` in the prefix."""
    words = posexplode(F.slice("prefix", col("rare") + 1, size("prefix")))
    exploded = lines.select("*", words.alias("position", "word"))
    return exploded.withColumn("position", col("position") + col("rare"))


def _build_entries(
    lines: DataFrame, words: Column, position: Column, cell: Column, role: Column
) -> DataFrame:
    """Select the columns that ``pack_entries`` expects."""
    return lines.select(
        *_LINE_KEYS,
        "size",
        "bitmap",
        words.alias("words"),
        position.alias("position"),
        cell.cast("long").alias("cell"),
        role.alias("role"),
    )


def _parcels(entries: DataFrame, amount: int) -> DataFrame:
    """Pack and repartition ``entries`` so that each task holds a few complete buckets.

    ``amount`` is the estimated number of entries and determines the partition count.
    """
    num_partitions = estimate_num_partitions(
        entries.sparkSession, amount, _ENTRIES_PER_TASK
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _PACK_BATCH_BYTES):
            yield line_filters.pack_entries(batch, _BUCKETS_PER_TASK * num_partitions)

    packed_entries = entries.mapInArrow(
        pack_batches, "lot long, entries binary, bitmaps binary"
    )
    return packed_entries.repartition(num_partitions, "lot")
