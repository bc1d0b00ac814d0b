"""Parse and format release years and the five-year periods they cover."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

from rooftally.codes import PERIOD_YEARS
from rooftally.functions.text import regex_full_match


def period_label(release: Column) -> Column:
    """Format a release year as its period, e.g. 2019 becomes ``2015-2019``."""
    first_year = release - (PERIOD_YEARS - 1)
    return concat(first_year.cast("string"), lit("-"), release.cast("string"))


def parse_release(text: Column) -> Column:
    """Parse a string of exactly four digits as a release year; return null otherwise."""
    return when(regex_full_match(text, "[0-9]{4}"), text.try_cast("int"))


def release_of(period: Column) -> Column:
    """Extract the release year, e.g. 2019 from ``2015-2019``; return null for any other format."""
    last_year = substring(period, 6, 4).try_cast("int")
    return when(regex_full_match(period, "[0-9]{4}-[0-9]{4}"), last_year)
