"""Sort indicator rows into dashboard display order."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rooftally.functions.categories import bracket_rank
from rooftally.indicators.definitions import INDICATORS
from rooftally.indicators.spec import Indicator, SortKey, belongs_to_indicators
from rooftally.schemas import INDICATOR_VALUES


def sort_keys(indicator: Indicator) -> list[Column | str]:
    """Return an indicator's sort keys. ``row_id`` breaks ties in stored or fetched order."""
    keys = [_apply_sort_direction(_sort_value(key), key) for key in indicator.order]
    return [*keys, "row_id", *indicator.headers]


def in_dashboard_order(
    rows: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
    *,
    scope: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Sort by ``scope``, by indicator and then by each indicator's ``sort_keys``, in one shuffle.

    If ``tasks`` is set, sorts within that many range partitions without shuffling the sort keys.
    """
    indicators_by_key: dict[tuple[int, SortKey], list[Indicator]] = defaultdict(list)
    for indicator in indicators:
        for position, key in enumerate(indicator.order):
            indicators_by_key[position, key].append(indicator)

    # A sort key is null for indicators that do not use it, so it does not affect their order.
    key_columns, sort_exprs, range_exprs = {}, [], []
    for position, key in sorted(indicators_by_key, key=lambda entry: entry[0]):
        name = f"_sort_key_{len(key_columns)}"
        key_columns[name] = when(
            belongs_to_indicators(indicators_by_key[position, key]), _sort_value(key)
        )
        sort_exprs.append(_apply_sort_direction(col(name), key))
        range_exprs.append(_apply_sort_direction(key_columns[name], key))

    tiebreakers = ["row_id", *INDICATOR_VALUES.names]
    order = [*scope, "indicator", *sort_exprs, *tiebreakers]
    if not tasks:
        return rows.withColumns(key_columns).orderBy(*order).drop(*key_columns)
    partitioned = rows.repartitionByRange(
        tasks, *scope, "indicator", *range_exprs, *tiebreakers
    )
    return (
        partitioned.withColumns(key_columns)
        .sortWithinPartitions(*order)
        .drop(*key_columns)
    )


def _apply_sort_direction(value: Column, key: SortKey) -> Column:
    return value.desc_nulls_last() if key.descending else value.asc_nulls_last()


def _sort_value(key: SortKey) -> Column:
    return (
        bracket_rank(col(key.column), key.brackets) if key.brackets else col(key.column)
    )
