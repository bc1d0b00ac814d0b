"""Adaptive blocking that pairs unresolved lines with all their candidates at minimal shuffle cost.

Two similar lines are blocked on the first word they share. If that word is so frequent that its
lines would have to be replicated across a large grid, they are blocked on their first two or three
shared words instead. Each extra word divides the block size by the vocabulary size (based on Wang,
Li and Feng, 2012). A key is extended only when row counts show that this reduces the shuffle.

An *assignment* is a row that places a line in the block for one ``key``. Its ``skipped`` column is
the number of the line's words that were skipped to form that key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rooftally.llm.frames import Materializer
from rooftally.llm.line_filters import EXTRA_PREFIX_WORDS, INDEXED, PROBES
from rooftally.operators.joins import broadcast_if_few

_PAYLOAD_COLUMNS = ["doc_id", "line_no", "size", "bitmap", "words", "role"]
_BLOCKING_KEYS = ["parent", "key"]


@dataclass(frozen=True)
class LineBlocker:
    """Plans blocks for a similarity ``threshold``, in cells of about ``cell_lines`` per role."""

    threshold: Fraction
    cell_lines: int
    store: Materializer

    def first_visits(self, probes: DataFrame, indexed_lines: DataFrame) -> DataFrame:
        """Assign the signatures of both inputs to the blocks of each of their prefix words."""
        lines_with_role = probes.withColumn("role", lit(PROBES)).unionByName(
            indexed_lines.withColumn("role", lit(INDEXED)), allowMissingColumns=True
        )
        initial_cols = {
            "words": concat("prefix", "further"),
            "key": lit(0),
            "skipped": lit(0),
        }
        return self._extended(lines_with_role.withColumns(initial_cols), key_words=0)

    def grid(self, assignments: DataFrame) -> DataFrame:
        """Compute the grid shape and shuffle cost for each key that has lines of both roles.

        ``rows`` and ``columns`` are the grid dimensions, ``entries`` is the total number of entries
        in its cells, and ``extended`` estimates the number of assignments if the key were extended.
        """
        num_probes = col("probes")
        num_indexed = col("lines")
        rows, columns = (
            ceil(count / self.cell_lines) for count in (num_probes, num_indexed)
        )
        counts = assignments.groupBy(*_BLOCKING_KEYS).agg(
            count_if(col("role") == PROBES).alias("probes"),
            count_if(col("role") == INDEXED).alias("lines"),
            F.sum(F.size("words") - EXTRA_PREFIX_WORDS - col("skipped")).alias(
                "extended"
            ),
        )
        shape = {
            "rows": rows,
            "columns": columns,
            "entries": num_probes * columns + num_indexed * rows,
        }
        return self.store(counts.filter("probes > 0 AND lines > 0").withColumns(shape))

    def cheapest(
        self, assignments: DataFrame, grid: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the assignments and grid for each key length. Together they cover every pair."""
        for key_words in range(1, EXTRA_PREFIX_WORDS + 1):
            costly_blocks = grid.filter("extended < entries").selectExpr(
                "key AS parent", "entries"
            )
            if costly_blocks.isEmpty():
                break
            hot_keys = broadcast_if_few(
                costly_blocks.select(col("parent").alias("key"))
            )
            child_assignments = self.store(
                self._extended(
                    assignments.join(hot_keys, "key", "left_semi"), key_words
                )
            )
            child_grid = self.grid(child_assignments)
            savings = costly_blocks.union(
                child_grid.select("parent", -col("entries"))
            ).groupBy("parent")
            keys_to_extend = (
                savings.agg(F.sum("entries").alias("saved"))
                .filter("saved > 0")
                .drop("saved")
            )
            keys_to_extend = broadcast_if_few(self.store(keys_to_extend))
            yield assignments, grid.join(keys_to_extend.toDF("key"), "key", "left_anti")
            assignments = child_assignments
            grid = child_grid.join(keys_to_extend, "parent", "left_semi")
        yield assignments, grid

    def _extended(self, assignments: DataFrame, key_words: int) -> DataFrame:
        """Extend each assignment's key by one word, with one row per possible next shared word.

        The smaller line of a pair can skip only half as many words as the larger. Indexed lines
        that skipped more therefore get a separate key, which is probed only by lines that can still
        be the smaller one.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        size = col("size").cast("long")
        can_be_smaller = (size - col("skipped")) * (
            numerator + denominator
        ) >= 2 * numerator * size
        sides = when(col("role") == INDEXED, array(can_be_smaller)).otherwise(
            when(can_be_smaller, lit([True, False])).otherwise(lit([True]))
        )
        skip_counts = sequence("skipped", F.size("words") - EXTRA_PREFIX_WORDS - 1)
        key = xxhash64("parent", get("words", col("skipped") + key_words), "side")
        return (
            assignments.withColumn("parent", col("key"))
            .select(*_PAYLOAD_COLUMNS, "parent", explode(skip_counts).alias("skipped"))
            .withColumn("side", explode(sides))
            .select(*_PAYLOAD_COLUMNS, "skipped", "parent", key.alias("key"))
        )


def assign_grid_cells(assignments: DataFrame, grid: DataFrame) -> DataFrame:
    """Add ``cell``, replicating probes across one grid row and indexed lines across one column."""
    rows, columns = col("rows"), col("columns")
    salt = xxhash64("doc_id", "line_no", "key")
    row_start = pmod(salt, rows) * columns
    row_cells = sequence(row_start, row_start + columns - 1)
    column_cells = sequence(pmod(salt, columns), rows * columns - 1, columns)
    cells = when(col("role") == PROBES, row_cells).otherwise(column_cells)
    return assignments.join(broadcast_if_few(grid), _BLOCKING_KEYS).withColumn(
        "cell", explode(cells)
    )
