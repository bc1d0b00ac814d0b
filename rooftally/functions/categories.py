"""Map values to categories and ordered brackets, with explicit null handling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    lit,
    nullif,
    when,
)

from rooftally.functions.literals import string_array_literal


def if_else(
    condition: Column, if_true: Column | str | None, if_false: Column | str | None
) -> Column:
    """Return ``if_true`` or ``if_false`` based on ``condition``, or null if it is null."""
    return when(condition, if_true).when(~condition, if_false)


def in_set(value: Column, members: Sequence[str]) -> Column:
    """Null-safe membership test: return false instead of null for a null ``value``."""
    return value.isNotNull() & array_contains(string_array_literal(members), value)


def classify(value: Column, categories: Mapping[str, Sequence[str]]) -> Column:
    """Return the name of the first category containing ``value``, or null if none does."""
    return coalesce(
        *(when(in_set(value, members), name) for name, members in categories.items())
    )


def bracket_or_null(value: Column, brackets: Sequence[str]) -> Column:
    """Return ``value`` if it is in ``brackets``, otherwise null."""
    return when(array_contains(string_array_literal(brackets), value), value)


def bracket_rank(value: Column, brackets: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``brackets``, or null if it is not listed."""
    return nullif(array_position(string_array_literal(brackets), value), lit(0)).cast(
        "int"
    )
