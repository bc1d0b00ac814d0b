"""Types and predicates for declaring indicators."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField, StructType

from rooftally.codes import TRACT
from rooftally.functions.labels import PERCENT_MARKER
from rooftally.functions.literals import is_one_of, to_sql_list
from rooftally.schemas import DIMENSIONS, INDICATOR_VALUES, MEASURES


class Total(Enum):
    """How the selected estimates are aggregated into an indicator's measures."""

    AS_PUBLISHED = auto()
    LENIENT_SUM = auto()
    STRICT_SUM = auto()


class MergeStrategy(Enum):
    """How a refresh resolves a conflict between a new value and the one stored in history."""

    KEEP_BOTH = auto()
    KEEP_LARGEST = auto()


@dataclass(frozen=True)
class Dimension:
    """A string column derived from a variable's ``label`` or its code (``variable``).

    If ``brackets`` is set, unlisted values are published as null.
    """

    header: str
    value: Callable[[Column], Column]
    source: str = "label"
    brackets: tuple[str, ...] = ()


@dataclass(frozen=True)
class Measure:
    """A numeric column computed from percentages only, counts only, or all rows (``None``)."""

    header: str
    percent: bool | None = None

    @property
    def label_test(self) -> str:
        """SQL predicate for whether a selected variable contributes to this measure."""
        if self.percent is None:
            return "true"
        return f"contains(label, '{PERCENT_MARKER}') = {self.percent}"


@dataclass(frozen=True)
class SortKey:
    """A sort key for dashboard rows. Nulls and unlisted brackets sort last."""

    column: str
    descending: bool = False
    brackets: tuple[str, ...] = ()


PERIOD_DESC = SortKey("period", descending=True)
BATCH_DESC = SortKey("batch", descending=True)


@dataclass(frozen=True, kw_only=True)
class Indicator:
    """An indicator's observation filters, output layout and history merge strategy."""

    name: str
    table_id: str
    levels: tuple[str, ...]
    codes: tuple[str, ...] = ()
    label_has: tuple[str, ...] = ()
    label_lacks: tuple[str, ...] = ()
    period_header: str = "Year"
    dimensions: tuple[Dimension, ...] = ()
    measures: tuple[Measure, ...]
    total: Total = Total.AS_PUBLISHED
    merge: MergeStrategy = MergeStrategy.KEEP_BOTH
    order: tuple[SortKey, ...] = (PERIOD_DESC, BATCH_DESC)

    @property
    def is_map(self) -> bool:
        """Whether the indicator feeds a tract map and therefore retains the ``geoid`` column."""
        return TRACT in self.levels

    @property
    def tests_labels(self) -> bool:
        """Whether the indicator filters variables by label."""
        return bool(self.label_has or self.label_lacks)

    @property
    def reads_labels(self) -> bool:
        """Whether the indicator requires labels from the variable catalog."""
        return (
            self.tests_labels
            or any(dimension.source == "label" for dimension in self.dimensions)
            or any(measure.percent is not None for measure in self.measures)
        )

    @property
    def headers(self) -> dict[str, str]:
        """Ordered mapping from the common-schema columns in use to their display headers."""
        geo_headers = {"geoid": "GEOID", "geography": "Tract"} if self.is_map else {}
        return {
            **(geo_headers or {"geography": "Geography"}),
            "period": self.period_header,
            **{
                name: dimension.header
                for name, dimension in zip(DIMENSIONS, self.dimensions)
            },
            **{name: measure.header for name, measure in zip(MEASURES, self.measures)},
        }

    @property
    def plain_names(self) -> list[str]:
        """Display headers as snake_case names that need no quoting, e.g. ``estimated_units``."""
        return [re.sub(r"\W+", "_", header).lower() for header in self.headers.values()]

    @property
    def schema(self) -> StructType:
        """Schema of the published table."""
        return StructType(
            [
                StructField(header, INDICATOR_VALUES[name].dataType)
                for name, header in self.headers.items()
            ]
        )

    @property
    def observation_test(self) -> str:
        """SQL predicate for the filters that need no label and can be pushed down to the scan."""
        return " AND ".join(
            [*self._code_tests(), f"geo_level IN ({to_sql_list(self.levels)})"]
        )

    @property
    def variable_test(self) -> str:
        """SQL predicate for the filters that do not depend on geography."""
        includes = [
            f"contains(label, {to_sql_list([text])})" for text in self.label_has
        ]
        excludes = [
            f"NOT contains(label, {to_sql_list([text])})" for text in self.label_lacks
        ]
        return " AND ".join([*self._code_tests(), *includes, *excludes])

    def _code_tests(self) -> list[str]:
        allowed = {"table_id": [self.table_id], "variable": self.codes}
        return [
            f"{name} IN ({to_sql_list(values)})"
            for name, values in allowed.items()
            if values
        ]


def belongs_to_indicators(indicators: Iterable[Indicator]) -> Column:
    """Return whether a row in the common schema belongs to any of ``indicators``."""
    return is_one_of("indicator", (indicator.name for indicator in indicators))


def matches_indicator_source(indicators: Iterable[Indicator]) -> Column:
    """Return whether an observation's table, level and code match any of ``indicators``."""
    return expr(
        " OR ".join(f"({indicator.observation_test})" for indicator in indicators)
    )


def indicator_flag(
    indicators: Sequence[Indicator], predicate: Callable[[Indicator], bool]
) -> Column:
    """Return whether a row's indicator satisfies ``predicate``.

    Assumes every row belongs to one of ``indicators``. The result is a literal if all or none of
    them match, which lets Spark prune unreachable branches.
    """
    matching = [indicator for indicator in indicators if predicate(indicator)]
    return (
        lit(True)
        if len(matching) == len(indicators)
        else belongs_to_indicators(matching)
    )
