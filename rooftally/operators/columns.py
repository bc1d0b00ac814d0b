"""Add expensive columns without repeated evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def compute_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add new ``columns``, evaluating each once per row regardless of downstream operations.

    After ``withColumns``, predicate pushdown inlines a column's expression at every reference,
    and chained parsing steps multiply those copies. A generator acts as a pushdown barrier,
    even if it yields a single row.
    """
    values = array(struct(*(column.alias(name) for name, column in columns.items())))
    # Evaluate in a projection, which unlike a generator also eliminates common subexpressions.
    return rows.withColumn("_once", values).select(*rows.columns, inline_outer("_once"))
