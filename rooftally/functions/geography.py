"""Display names for counties, places and tracts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    left,
    length,
    lit,
    overlay,
    regexp_replace,
    substring_index,
    when,
)

from rooftally.functions.text import remove_first


def tract_name(name: Column) -> Column:
    """Return the tract name without its county and state."""
    return substring_index(name, ", ", 1)


def abbreviate_state(name: Column, state_name: Column, state_abbr: Column) -> Column:
    """Abbreviate the first occurrence of the state in ``name``; no-op if the state is unknown."""
    position = instr(name, state_name)
    abbreviated = overlay(name, state_abbr, position, length(state_name))
    return when(position > 0, abbreviated).otherwise(name)


def strip_place_type(name: Column) -> Column:
    """Remove the first `` city`` and then the first `` town``, even if part of a longer word."""
    return remove_first(remove_first(name, " city"), " town")


def dashboard_name(name: Column, state_name: Column, state_abbr: Column) -> Column:
    """Return the short name shown on dashboards, e.g. ``Oak city, Abalia`` becomes ``Oak, AB``.

    This also turns ``Oak township`` into ``Oakship``. Published histories are keyed on these names;
    prefer ``anchored_name`` for new ones.
    """
    return abbreviate_state(strip_place_type(name), state_name, state_abbr)


def anchored_name(name: Column, state_name: Column, state_abbr: Column) -> Column:
    """Shorten ``name`` by rewriting only the suffix ``[ city| town], <state>``."""
    suffix = concat(lit(", "), state_name)
    base_name = left(name, length(name) - length(suffix))
    short_name = concat(
        regexp_replace(base_name, r" (?:city|town)\z", ""), lit(", "), state_abbr
    )
    return when(name.endswith(suffix), short_name).otherwise(name)
