"""Arithmetic on estimates and margins of error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, sqrt, when

DECIMALS = 4


def round_measure(value: Column) -> Column:
    """Round ``value`` to remove floating-point error, so that 5.3 + 38.4 equals a stored 43.7."""
    return F.round(value, DECIMALS)


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def lenient_sum(value: Column) -> Column:
    """Aggregate function: return the rounded sum of non-null values, or 0 if there are none."""
    return round_measure(zero_if_null(F.sum(value)))


def strict_sum(value: Column) -> Column:
    """Aggregate function: return the rounded sum, or null if any value is null."""
    return when(bool_and(value.isNotNull()), round_measure(F.sum(value)))


def value_where(condition: Column, col_name: str = "estimate") -> Column:
    """Aggregate function: return ``col_name`` for the single observation matching ``condition``.

    Duplicate fetches do not affect the result, so a pivot needs no extra shuffle to deduplicate.
    """
    return F.max(when(condition, col(col_name)))


def estimate_of(variable: str) -> Column:
    """Aggregate function: return a variable's estimate when grouped by geography and release."""
    return value_where(col("variable") == variable)


def positive_or_null(value: Column) -> Column:
    """Return ``value`` if it is positive, otherwise null."""
    return when(value > 0, value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    return numerator / positive_or_null(denominator)


def proportion_moe(
    subset: Column, subset_moe: Column, total: Column, total_moe: Column
) -> Column:
    """Compute the margin of error of the proportion ``subset / total``.

    Falls back to the more conservative ratio formula if the proportion formula's radicand is
    negative.
    """
    subset_term = subset_moe * total
    total_term = total_moe * subset
    difference = subset_term * subset_term - total_term * total_term
    variance = when(
        difference < 0, subset_term * subset_term + total_term * total_term
    ).otherwise(difference)
    return sqrt(variance) / when(total > 0, total * total)
