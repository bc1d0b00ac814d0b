"""Partition rows into blocks of bounded size and convert them between Arrow and NumPy."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64


def count_blocks(df: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    """Count the ``blocks`` each group needs for roughly ``block_size`` rows or fewer per block."""
    return df.groupBy(*keys).agg(ceil(count("*") / block_size).alias("blocks"))


def block_id(id_col: str) -> Column:
    """Assign a row to one of its group's ``blocks`` by hash, so task retries are deterministic."""
    return pmod(xxhash64(id_col), col("blocks"))


def repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all shuffle partitions before each row is exploded into thousands.

    Adaptive execution sizes partitions by shuffle bytes and would coalesce them into one task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to lists, flattening extra axes. Inverse of ``list_array_to_matrix``."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix[0].size))
