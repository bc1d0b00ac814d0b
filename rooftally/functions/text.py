"""Literal, case-sensitive string matching and strict number parsing."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, when

_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def contains_all(text: Column, *substrings: str, unless: Iterable[str] = ()) -> Column:
    """Return whether ``text`` contains all ``substrings`` and none of ``unless``.

    Null text satisfies neither an inclusion nor an exclusion check.
    """
    required_conditions = [text.contains(substring) for substring in substrings]
    return all_of(
        required_conditions + [~text.contains(substring) for substring in unless]
    )


def starts_with_any(text: Column, prefixes: Iterable[str | None]) -> Column:
    """Return whether ``text`` starts with any prefix, ignoring empty and ``None`` prefixes."""
    return any_of(text.startswith(prefix) for prefix in prefixes if prefix)


def regex_full_match(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches all of ``text``, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def replace_first(text: Column, old: str, new: str) -> Column:
    """Replace the first occurrence of ``old`` with ``new``; Spark's built-ins replace them all."""
    replacement = new.replace("\\", "\\\\").replace("$", "\\$")
    # The pattern consumes the rest of the string, so it can match only once.
    return regexp_replace(text, rf"(?s){re.escape(old)}(.*+)", f"{replacement}$1")


def remove_first(text: Column, substring: str) -> Column:
    """Remove the first occurrence of ``substring`` from ``text``."""
    return replace_first(text, substring, "")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double; return null if invalid.

    Stricter than a cast, which also accepts padding, ``NaN``, ``Infinity`` and ``1d``.
    """
    return when(regex_full_match(text, _DECIMAL_PATTERN), text.try_cast("double"))
