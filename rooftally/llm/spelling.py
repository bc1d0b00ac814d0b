"""Group the spelling variants in a vocabulary using k-d trees over letter-count vectors.

There is one tree per word length. Each upper level splits on one letter, chosen from counts over
the whole vocabulary, until the cells are small enough for a task. Spark replicates each word to the
cells, of its own length and of the next, whose bounding box is within one edit. The lower levels
are built and searched inside tasks; see ``letter_tree``.

Cells that remain oversized, such as one full of anagrams, are split into blocks.
"""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    product,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from rooftally.llm.frames import Materializer, scratch_tables, stored
from rooftally.llm.grid import JoinSide, cogroup_in_blocks
from rooftally.llm.letter_tree import NUM_DIMENSIONS, WordIndex, count_letters
from rooftally.operators.blocks import to_list_array
from rooftally.operators.columns import compute_once
from rooftally.operators.joins import broadcast_if_few

LETTERS = r"[A-Za-zÀ-ÿ]"
# Approximate total number of letters indexed per cell. The query words in one task may total a
# small multiple of this.
CELL_LETTERS = 1 << 18
_SEARCHES_PER_WORD = 2
# Skip splits with less than this fraction of the words on one side: they are not worth the extra
# cross-cell searches.
_MIN_SPLIT_FRACTION = 0.1
_CELL_KEY = ["length", "cell"]


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of at least ``min_length`` letters.

    Only A-Z are lower-cased. Texts are never truncated, and every row is tokenized, including
    duplicates and rows with a null ``doc_id``. Null and empty texts produce no words. Other columns
    are not read.
    """
    tokens = regexp_extract_all("text", lit(f"{letters}{{{max(min_length, 1)},}}+"), 0)
    token = col("run")
    lowercased = when(octet_length(token) == length(token), lower(token)).otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )
    exploded = docs.select("doc_id", explode(tokens).alias("run"))
    return exploded.select("doc_id", lowercased.alias("word"))


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    cell_letters: int = CELL_LETTERS,
) -> DataFrame:
    """Group the spelling variants in ``word`` and return ``word, form, root, n, n_near, form_n``.

    A word is included if it has at least ``min_length`` code points and occurs ``n >= min_count``
    times. Two words are neighbours if their Levenshtein distance in code points is 1. A word's
    canonical ``form`` is the most frequent of its ``n_near`` neighbours, with ties broken by
    code-point order, provided that neighbour's count ``form_n`` is at least ``dominance * n``;
    otherwise both are null. ``root`` is the end of the ``form`` chain and may be the word itself.

    Null and empty words are dropped, words are never truncated, and each input row counts as one
    occurrence. Empty input gives empty output. Other columns are not read.
    """
    if dominance <= 1:
        raise ValueError("A form must be more frequent than its variants")
    counts = (
        compute_once(occurrences.select(col("word").alias("given")), word=col("given"))
        .filter(length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    with scratch_tables(occurrences.sparkSession, "spelling") as store:
        words = store(counts.filter(col("n") >= min_count))
        pairs = _find_similar_pairs(
            _assign_cells(words, cell_letters, store), cell_letters, store
        )
        with_forms = store(_with_canonical_forms(words, pairs, dominance))
        with_roots = with_forms.join(
            _resolve_roots(with_forms, store), "word", "left"
        ).select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )
        return stored(with_roots, "spelling-variants")


def _assign_cells(
    words: DataFrame, cell_letters: int, store: Materializer
) -> DataFrame:
    """Emit a row per word for each ``length`` and ``cell`` that may contain one of its neighbours.

    A cell ID is a bitmask with a bit set for every split the cell lies above. One edit crosses at
    most one split upwards and, unless it inserts a letter, one downwards. For two cells of the same
    length, only the one below the first split separating them queries the other. ``is_at_home``
    marks the row for the word's own cell.
    """

    @arrow_udf("array<tinyint>")
    def vectorize(words: pa.Array) -> pa.Array:
        return to_list_array(
            count_letters(words).ravel(), np.full(len(words), NUM_DIMENSIONS)
        )

    def get_split_bits(margin_predicate: Callable[[Column], Column]) -> Column:
        matching = F.filter(
            "splits",
            lambda split: margin_predicate(get("point", split.axis) - split.most),
        )
        return coalesce(matching["bit"], array())

    def get_adjacent_cells(up_bit: Column) -> Column:
        down_bits = F.filter(
            "downs", lambda down_bit: (down_bit > up_bit) & (col("added") == 0)
        )
        return transform(
            array_prepend(down_bits, 0),
            lambda down_bit: col("home") + up_bit - down_bit,
        )

    vectors = store(
        words.withColumns({"point": vectorize("word"), "length": length("word")})
    )
    splits = broadcast_if_few(store(_compute_top_level_splits(vectors, cell_letters)))
    zero = lit(0).cast("long")
    queries = compute_once(
        vectors.withColumn("added", explode(lit([0, 1])))
        .withColumn("length", col("length") + col("added"))
        .join(splits, "length", "left"),
        home=aggregate(
            get_split_bits(lambda margin: margin > 0), zero, lambda acc, x: acc + x
        ),
        ups=get_split_bits(lambda margin: margin == 0),
        downs=get_split_bits(lambda margin: margin == 1),
    )
    cells = array_prepend(flatten(transform("ups", get_adjacent_cells)), col("home"))
    is_own_cell = (col("cell") == col("home")) & (col("added") == 0)
    assignments = queries.withColumn("cell", explode(cells))
    return store(
        assignments.select(*_CELL_KEY, "word", "n", is_own_cell.alias("is_at_home"))
    )


def _compute_top_level_splits(vectors: DataFrame, cell_letters: int) -> DataFrame:
    """Return ``length, splits``, with one split for each upper level of the tree.

    A split has an ``axis`` and a threshold, ``most``, the maximum value on its lower side. The most
    balanced axes are chosen first, until the largest cell is estimated to be small enough.
    """
    coordinates = vectors.select("length", posexplode("point").alias("axis", "most"))
    axis_window = Window.partitionBy("length", "axis")
    size, lower_size = (
        F.sum("count").over(window)
        for window in (axis_window, axis_window.orderBy("most"))
    )
    balance_window = Window.partitionBy("length").orderBy("larger", "axis")
    largest_cell_size = (
        col("size") * product("larger").over(balance_window) / col("larger")
    )
    split = struct("axis", "most", expr("shiftleft(1L, axis) AS bit"))
    return (
        coordinates.groupBy(*coordinates.columns)
        .count()
        .withColumns(
            {"size": size, "larger": greatest(lower_size, size - lower_size) / size}
        )
        .filter(col("larger") <= 1 - _MIN_SPLIT_FRACTION)
        .groupBy("length", "axis", "size")
        .agg(F.min(struct("larger", "most")).alias("best"))
        .select("*", "best.*")
        .withColumn("fullest", largest_cell_size)
        .filter(col("fullest") > _max_words_per_cell(cell_letters))
        .groupBy("length")
        .agg(collect_list(split).alias("splits"))
    )


def _find_similar_pairs(
    assignments: DataFrame, cell_letters: int, store: Materializer
) -> DataFrame:
    """Return ``word, n, other, other_n`` once for each pair of words at edit distance 1."""

    def search_cell(indexed: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(indexed) or not len(queries):
            return pa.table({})
        matches = [
            np.stack(pairs)
            for pairs in WordIndex(indexed["word"]).near(queries["word"])
        ]
        query_idx, match_idx = np.concatenate(
            [np.empty((2, 0), np.int64), *matches], axis=1
        )
        queries, indexed = queries.take(query_idx), indexed.take(match_idx)
        pairs = pa.table(
            [queries["word"], queries["n"], indexed["word"], indexed["n"]],
            ["word", "n", "other", "other_n"],
        )
        # Words in the same cell match in both directions, so keep only one ordering.
        is_duplicate = pc.and_(
            queries["is_at_home"], pc.greater(pairs["word"], pairs["other"])
        )
        return pairs.filter(pc.invert(is_duplicate))

    words_per_cell = _max_words_per_cell(cell_letters)
    cogrouped = cogroup_in_blocks(
        JoinSide(assignments.filter("is_at_home"), "word", words_per_cell),
        JoinSide(assignments, "word", _SEARCHES_PER_WORD * words_per_cell),
        _CELL_KEY,
        store,
    )
    return cogrouped.applyInArrow(
        search_cell, "word string, n long, other string, other_n long"
    )


def _with_canonical_forms(
    words: DataFrame, pairs: DataFrame, dominance: int
) -> DataFrame:
    """Add ``n_near``, ``form`` and ``form_n`` to ``words``."""
    directed_edges = [
        struct(
            col(src).alias("word"),
            (-col(dst_count)).alias("rarity"),
            col(dst).alias("other"),
        )
        for src, dst, dst_count in (
            ("word", "other", "other_n"),
            ("other", "word", "n"),
        )
    ]
    neighbours = (
        pairs.select(inline(array(*directed_edges)))
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min(struct("rarity", "other")).alias("best"))
    )
    best_count = -col("best.rarity")
    is_dominant = best_count >= dominance * col("n")
    return words.join(neighbours, "word", "left").select(
        "word",
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_dominant, col("best.other")).alias("form"),
        when(is_dominant, best_count).alias("form_n"),
    )


def _resolve_roots(with_forms: DataFrame, store: Materializer) -> DataFrame:
    """Return ``word, root`` for at least the words that have a canonical form.

    Roots are propagated breadth-first, which limits skew: no join key has more rows than a word has
    neighbours. Counts fall by a constant factor at each level, so few iterations are needed.
    """
    variants = with_forms.filter(col("form").isNotNull()).select("word", "form")
    roots = with_forms.filter("form IS NULL AND n_near > 0").select(
        "word", col("word").alias("root")
    )
    levels = [roots]
    while not levels[-1].isEmpty():
        children = variants.join(levels[-1].toDF("form", "root"), "form")
        levels.append(store(children.select("word", "root")))
    return reduce(DataFrame.union, levels)


def _max_words_per_cell(cell_letters: int) -> Column:
    return ceil(cell_letters / col("length"))
