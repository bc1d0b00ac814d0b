"""Reading variable codes and label paths such as ``Estimate!!TENURE!!Homes!!Owner-occupied``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    try_element_at,
    when,
)

from rooftally.functions.text import remove_first, replace_first

SEPARATOR = "!!"
PERCENT_MARKER = "Percent"
# Positions of the label segments that the publisher uses for dimensions.
DIMENSION_SEGMENTS = (2, 4, 5)


def extract_table_id(variable: Column) -> Column:
    """Extract the table ID from a variable code, e.g. ``DP04`` from ``DP04_0046P``."""
    return substring_index(variable, "_", 1)


def split_label(label: Column) -> Column:
    """Split a label into an array of segments."""
    return split(label, SEPARATOR)


def segment(label: Column, position: int) -> Column:
    """Return the segment at a 1-based position (from the end if negative), or null if absent."""
    return try_element_at(split_label(label), lit(position))


def parent_path(label: Column) -> Column:
    """Return the label without its last segment, or null if it has only one."""
    depth = size(split_label(label))
    return when(
        depth > 1, array_join(F.slice(split_label(label), 1, depth - 1), SEPARATOR)
    )


def strip_colons(label: Column) -> Column:
    """Remove colons, which some releases append to totals."""
    return replace(label, lit(":"))


def wording(label: Column) -> Column:
    """Normalize a label across releases: lowercase it and strip colons and parenthesized text."""
    return lower(regexp_replace(label, r":|\([^)]*\)", ""))


def is_percent(label: Column) -> Column:
    """Return whether the label describes a percentage."""
    return label.contains(PERCENT_MARKER)


def is_additive(label: Column) -> Column:
    """Return whether a profile or detailed table label describes a count that can be summed."""
    return label.startswith(f"Estimate{SEPARATOR}") & ~label.contains("Median")


def age_band(text: Column) -> Column:
    """``25 to 44 years`` gives ``25-44``, and ``65 years and over`` gives ``65 and over``."""
    return remove_first(replace_first(text, " to ", "-"), " years")
