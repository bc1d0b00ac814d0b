"""Filter stored observations using predicates that can be pushed down to the scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from rooftally.codes import PERIOD_YEARS, PLACE, TABLES_BY_LEVEL
from rooftally.functions.literals import is_one_of
from rooftally.functions.text import all_of, any_of, starts_with_any


@dataclass(frozen=True)
class Area:
    """A county, its tracts, and the places in its state whose names match the given prefixes."""

    state_fips: str
    county_fips: str
    place_prefixes: Sequence[str] = ()

    def __post_init__(self) -> None:
        # Deduplicate and sort so equality ignores order. Drop empty prefixes so they match nothing.
        normalized_prefixes = tuple(sorted(set(filter(None, self.place_prefixes))))
        object.__setattr__(self, "place_prefixes", normalized_prefixes)

    def __str__(self) -> str:
        return f"county {self.state_fips}{self.county_fips} with places {list(self.place_prefixes)}"

    @classmethod
    def of_dashboards(
        cls, dashboards: DataFrame, state_fips: str, county_fips: str
    ) -> "Area":
        """Build a county's area from the place prefixes of all its dashboards."""
        county_dashboards = dashboards.filter(
            (col("state_fips") == state_fips) & (col("county_fips") == county_fips)
        )
        prefixes = (
            county_dashboards.select(explode("place_prefixes")).distinct().collect()
        )
        return cls(state_fips, county_fips, [prefix for (prefix,) in prefixes])

    def includes(self, other: "Area") -> bool:
        """Return whether this area has the same county and every place that ``other`` can match."""
        if (self.state_fips, self.county_fips) != (other.state_fips, other.county_fips):
            return False
        return all(
            prefix.startswith(self.place_prefixes) for prefix in other.place_prefixes
        )

    def covers(self) -> Column:
        """Return a predicate matching observations in this area."""
        is_place = col("geo_level") == PLACE
        matches_place = is_place & starts_with_any(col("geo_name"), self.place_prefixes)
        in_county = ~is_place & (col("county_fips") == self.county_fips)
        return (col("state_fips") == self.state_fips) & (in_county | matches_place)


def filter_observations(
    observations: DataFrame,
    *,
    releases: Sequence[int] | None = None,
    tables: Sequence[str] | None = None,
    levels: Sequence[str] | None = None,
    variables: Sequence[str] | None = None,
    area: Area | None = None,
) -> DataFrame:
    """Return observations matching all given filters, without deduplicating repeated fetches."""
    filters = {
        "acs_year": releases,
        "table_id": tables,
        "geo_level": levels,
        "variable": variables,
    }
    predicates = [
        is_one_of(name, values)
        for name, values in filters.items()
        if values is not None
    ]
    return observations.filter(
        all_of([*predicates, area.covers()] if area else predicates)
    )


def get_distinct_releases(df: DataFrame) -> list[int]:
    """Return the distinct releases in ``df``, oldest first. Collects only one row per year."""
    return sorted(row.acs_year for row in df.select("acs_year").distinct().collect())


def get_release_range(last_release: int, count: int = PERIOD_YEARS) -> range:
    """Return ``count`` consecutive releases, up to and including ``last_release``."""
    return range(last_release - count + 1, last_release + 1)


def is_fetched_table() -> Column:
    """Return a predicate matching the tables that dashboards fetch at each geography level."""
    return any_of(
        (col("geo_level") == level) & is_one_of("table_id", tables)
        for level, tables in TABLES_BY_LEVEL.items()
    )
