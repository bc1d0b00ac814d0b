"""Compute the k-skyband of each group: the rows dominated by fewer than k others.

One row dominates another if it is no lower in one column, no higher in a second, and sorts earlier
by name. The skyband contains the top k rows of any ranking that increases with the first column,
decreases with the second and breaks ties by name. Dominance is transitive, so a row pruned within
a partition is also pruned for the whole group, and partial skybands can be merged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rooftally.llm.arrays import coalesce_batches, factorize, run_start_mask
from rooftally.llm.frames import Materializer, estimate_num_partitions
from rooftally.operators.blocks import block_id, count_blocks
from rooftally.operators.joins import broadcast_if_few

# Approximate number of rows per block when merging partial skybands.
MERGED_ROWS = 1 << 15
_PREFILTER_BYTES = 16 << 20
_BATCH_ROWS = 256
_PARTS_PER_TASK = 16


def find_skyband_indices(high: np.ndarray, low: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the rows dominated by fewer than ``k`` earlier rows.

    Rows must be sorted by name. A row with ``k`` dominators also has ``k`` in the skyband, so only
    skyband rows need to be counted.
    """
    high, low = (np.unique(values, return_inverse=True)[1] for values in (high, low))
    high, low = (ranks.astype(np.min_scalar_type(len(ranks))) for ranks in (high, low))

    def is_dominated_by(indices: np.ndarray, others: np.ndarray) -> np.ndarray:
        return (high[others] >= high[indices, None]) & (
            low[others] <= low[indices, None]
        )

    skyband = np.arange(min(k, len(high)))
    for start in range(k, len(high), _BATCH_ROWS):
        batch = np.arange(start, min(start + _BATCH_ROWS, len(high)))
        counts = _count_true_per_row(is_dominated_by(batch, skyband))
        batch = batch[counts < k]
        counts = counts[counts < k]
        counts += _count_true_per_row(np.tril(is_dominated_by(batch, batch), -1))
        skyband = np.append(skyband, batch[counts < k])
    return skyband


@dataclass(frozen=True)
class Skyband:
    """A k-skyband query per ``group``, over ``high`` and ``low`` columns and a unique ``name``."""

    group: Sequence[str]
    high: str
    low: str
    name: str
    k: int

    def thin(self, table: pa.Table) -> pa.Table:
        """Filter ``table`` to the skyband of each group. The table must not contain nulls."""
        table = table.sort_by(
            [(column, "ascending") for column in (*self.group, self.name)]
        )
        starts = np.flatnonzero(
            run_start_mask(*(factorize(table[key])[1] for key in self.group))
        )
        high = np.asarray(table[self.high])
        low = np.asarray(table[self.low])
        indices = [
            start + find_skyband_indices(high[start:stop], low[start:stop], self.k)
            for start, stop in zip(starts, [*starts[1:], len(table)])
        ]
        return table.take(np.concatenate(indices)) if indices else table

    def of(
        self, df: DataFrame, store: Materializer, rows_per_block: int = MERGED_ROWS
    ) -> DataFrame:
        """Prune each partition map-side, then iteratively merge the partial skybands in blocks.

        Merging stops once every group has been merged in a single block. It also stops when the
        block count no longer decreases, e.g. when few rows dominate others; the result may then
        include a few rows outside the skyband.
        """
        schema = df.schema.toNullable()
        prune = self.thin
        keys = [*self.group, "blocks"]

        def prune_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, _PREFILTER_BYTES):
                yield from prune(pa.table(batch)).to_batches()

        def merge(block: pa.Table) -> pa.Table:
            return prune(block.select(schema.names))

        df = store(df.mapInArrow(prune_partition, schema))
        prev_extra_blocks = None
        while prev_extra_blocks != 0:
            block_counts = store(count_blocks(df, self.group, rows_per_block))
            num_groups, num_blocks = block_counts.agg(
                count("*"), F.sum("blocks")
            ).first()
            if not num_groups or num_blocks - num_groups == prev_extra_blocks:
                break
            salted = df.join(broadcast_if_few(block_counts), list(self.group))
            salted = salted.withColumn("blocks", block_id(self.name))
            num_partitions = estimate_num_partitions(
                df.sparkSession, num_blocks, _PARTS_PER_TASK
            )
            df = store(
                salted.repartition(num_partitions, *keys)
                .groupBy(*keys)
                .applyInArrow(merge, schema)
            )
            prev_extra_blocks = num_blocks - num_groups
        return df


def _count_true_per_row(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(mask, axis=1)).sum(axis=1, dtype=np.int64)
