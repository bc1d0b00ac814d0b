"""Derive indicator rows from observations in one scan for any number of indicators and releases.

Label predicates and label parsing depend only on the variable, so they run on the small catalog.
The observations are then joined to the resulting variable-to-indicator mapping.

``scope`` lists extra grouping columns, such as ``dashboard_id``. Each group is derived separately.
"""

from collections.abc import Sequence
from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    lpad,
    right,
    substring_index,
    translate,
    when,
    xxhash64,
)

from rooftally.codes import PLACE
from rooftally.functions import geography
from rooftally.functions.categories import bracket_or_null
from rooftally.functions.labels import extract_table_id
from rooftally.functions.literals import to_sql_list, string_array_literal
from rooftally.functions.measures import lenient_sum, zero_if_null, strict_sum
from rooftally.functions.periods import period_label
from rooftally.indicators.definitions import INDICATORS, MAP_INDICATORS
from rooftally.indicators.spec import (
    Indicator,
    Total,
    belongs_to_indicators,
    indicator_flag,
    matches_indicator_source,
)
from rooftally.operators.joins import join_variables, with_state_names
from rooftally.operators.shuffles import OBSERVATIONS_PER_TASK, estimate_num_tasks
from rooftally.schemas import (
    COMMON_LAYOUT,
    DIMENSIONS,
    FIGURE_KEY,
    MEASURES,
    OBSERVATION_KEY,
    VARIABLE_KEY,
)


def derive_indicators(
    observations: DataFrame,
    catalog: DataFrame,
    state_names: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
    *,
    scope: Sequence[str] = (),
    anchored_names: bool = False,
) -> DataFrame:
    """Derive new indicator rows for every release in ``observations``; see ``summarize``."""
    selected = select_observations(observations, catalog, indicators)
    tasks = None
    if _has_sums(indicators):
        tasks = estimate_num_tasks(observations, rows_per_task=OBSERVATIONS_PER_TASK)
    return summarize(
        selected,
        state_names,
        indicators,
        scope=scope,
        anchored_names=anchored_names,
        tasks=tasks,
    )


def derive_by_geoid(
    observations: DataFrame, catalog: DataFrame, state_names: DataFrame
) -> DataFrame:
    """Derive all indicators by GEOID with anchored names, keeping same-named places separate."""
    keyed = observations.withColumn("own_geoid", col("geoid"))
    rows = derive_indicators(
        keyed, catalog, state_names, scope=["own_geoid"], anchored_names=True
    )
    return rows.withColumn("geoid", col("own_geoid")).select(*COMMON_LAYOUT).distinct()


def select_observations(
    observations: DataFrame,
    catalog: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
) -> DataFrame:
    """Return each observation once per indicator that uses it, without a shuffle.

    Adds ``indicator``, the ``dim_1`` and ``dim_2`` values parsed from the label, and ``measure``:
    the number (1 or 2) of the measure that the estimate contributes to.
    """
    mappings = {indicator: _indicator_selection(indicator) for indicator in indicators}
    # A variable missing from the catalog still matches indicators that select by code alone.
    by_code = [
        mapping for indicator, mapping in mappings.items() if not indicator.tests_labels
    ]
    candidates = [array(*by_code)] if by_code else []
    rows = observations.filter(matches_indicator_source(indicators)).withColumn(
        "label", lit(None).cast("string")
    )
    if any(indicator.reads_labels for indicator in indicators):
        lookup = catalog.withColumn(
            "table_id", extract_table_id(col("variable"))
        ).select(*VARIABLE_KEY, array_compact(array(*mappings.values())).alias("uses"))
        rows = join_variables(rows, lookup, "left")
        candidates.insert(0, col("uses"))
    return (
        rows.select("*", inline(coalesce(*candidates)))
        .filter("array_contains(levels, geo_level)")
        .select(*observations.columns, "indicator", *DIMENSIONS, "measure")
    )


def summarize(
    selected: DataFrame,
    state_names: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
    *,
    scope: Sequence[str] = (),
    anchored_names: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate the result of ``select_observations`` into new rows in the common layout.

    The output also includes ``acs_year`` and a ``row_id`` that encodes the source order.
    Duplicates may remain; the merge removes them in a shuffle that it needs anyway.

    If ``tasks`` is set, repartitions by geography into that many partitions for better compression.
    """

    def maybe_repartition(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(tasks, *scope, "acs_year", *keys) if tasks else rows

    has_sums = _has_sums(indicators)
    required_columns = [
        "state_fips",
        "geo_name",
        "indicator",
        *DIMENSIONS,
        "measure",
        "estimate",
    ]
    rows = selected.select(*scope, *OBSERVATION_KEY, *required_columns)
    as_published = indicator_flag(
        indicators, lambda spec: spec.total is Total.AS_PUBLISHED
    )
    rows = with_geography(
        maybe_repartition(rows, "geoid").distinct() if has_sums else rows,
        state_names,
        indicators,
        anchored_names,
    ).withColumns(
        {
            "geoid": when(
                indicator_flag(indicators, lambda spec: spec.is_map), col("geoid")
            ),
            "period": period_label(col("acs_year")),
            "measure_1": expr("if(measure = 1, estimate, NULL)"),
            "measure_2": expr("if(measure = 2, estimate, NULL)"),
            "row_id": zero_if_null(when(as_published, _source_order_key())),
            "source": when(as_published, concat_ws(" ", "geoid", "variable")),
        }
    )
    if has_sums:
        rows = maybe_repartition(rows, "geoid", "geography")
        # Each AS_PUBLISHED row has a unique source, so it forms a single-row group.
        rows = rows.groupBy(*scope, *FIGURE_KEY, "acs_year", "row_id", "source").agg(
            *(_total(indicators, col(name)).alias(name) for name in MEASURES)
        )
    # Must run after aggregation, or different unlisted brackets would be summed together.
    rows = null_unlisted_brackets(rows, indicators)
    return rows.select(*scope, *COMMON_LAYOUT, "acs_year", "row_id")


def map_rows(observations: DataFrame) -> DataFrame:
    """Derive new tract map rows. Safe for streaming, as it needs no lookup table or shuffle."""
    names = [
        when(matches_indicator_source([indicator]), indicator.name)
        for indicator in MAP_INDICATORS
    ]
    return observations.filter(matches_indicator_source(MAP_INDICATORS)).select(
        coalesce(*names).alias("indicator"),
        "geoid",
        geography.tract_name(col("geo_name")).alias("geography"),
        period_label(col("acs_year")).alias("period"),
        col("estimate").alias("measure_1"),
    )


def with_geography(
    selected: DataFrame,
    state_names: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
    anchored_names: bool = False,
) -> DataFrame:
    """Add a ``geography`` column with the display name used by each row's indicator."""
    name = col("geo_name")
    state = (col("state_name"), col("state_abbr"))
    if anchored_names:
        short_name = geography.anchored_name(name, *state)
    else:
        short_name = geography.abbreviate_state(col("bare_name"), *state)
    is_map = indicator_flag(indicators, lambda spec: spec.is_map)
    has_places = indicator_flag(indicators, lambda spec: PLACE in spec.levels)
    bare_name = when(has_places, geography.strip_place_type(name)).otherwise(name)
    return (
        with_state_names(selected, state_names)
        .withColumn("bare_name", bare_name)
        .withColumn(
            "geography", when(is_map, geography.tract_name(name)).otherwise(short_name)
        )
        .drop("state_name", "state_abbr", "bare_name")
    )


def shown_as(indicators: Sequence[Indicator] = INDICATORS) -> Column:
    """Return a row's geography key: the GEOID for map indicators, otherwise the display name."""
    is_map = belongs_to_indicators(
        indicator for indicator in indicators if indicator.is_map
    )
    return when(is_map, col("geoid")).otherwise(col("geography"))


def select_with_recompute_units(
    observations: DataFrame, catalog: DataFrame, state_names: DataFrame
) -> DataFrame:
    """Run ``select_observations`` and add each row's recompute ``unit``.

    Aggregation and deduplication never cross units, so each unit can be recomputed independently.
    """
    rows = with_geography(select_observations(observations, catalog), state_names)
    return rows.withColumn("unit", unit()).drop("geography")


def unit() -> Column:
    """Hash a row's indicator and geography into a recompute unit. Colliding keys share a unit."""
    return xxhash64("indicator", shown_as())


def null_unlisted_brackets(
    rows: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Set dimension values to null if they are not in their indicator's list of brackets."""
    values = {name: col(name) for name in DIMENSIONS}
    for indicator in indicators:
        for name, dimension in zip(DIMENSIONS, indicator.dimensions):
            if dimension.brackets:
                bracket = bracket_or_null(col(name), dimension.brackets)
                values[name] = when(
                    belongs_to_indicators([indicator]), bracket
                ).otherwise(values[name])
    return rows.withColumns(values)


def cross_join_indicators(
    rows: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Cross join ``rows`` with the indicator names, so reports can include empty indicators."""
    names = string_array_literal(indicator.name for indicator in indicators)
    return rows.withColumn("indicator", explode(names))


def count_by_indicator(
    rows: DataFrame, indicators: Sequence[Indicator], /, **counts: Column
) -> DataFrame:
    """Aggregate ``rows`` by indicator, filling in zeros for indicators with no rows."""
    all_indicators = cross_join_indicators(
        rows.sparkSession.range(1, numPartitions=1), indicators
    )
    totals = rows.groupBy("indicator").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        all_indicators.select("indicator").join(totals, "indicator", "left").fillna(0)
    )


def _has_sums(indicators: Sequence[Indicator]) -> bool:
    return any(indicator.total is not Total.AS_PUBLISHED for indicator in indicators)


def _indicator_selection(indicator: Indicator) -> Column:
    """Build a struct mapping a variable and its label to ``indicator``, or null if not selected."""
    when_clauses = " ".join(
        f"WHEN {measure.label_test} THEN {number}"
        for number, measure in enumerate(indicator.measures, start=1)
    )
    mapping = expr(f"""struct(
            {to_sql_list([indicator.name])} AS indicator,
            array({to_sql_list(indicator.levels)}) AS levels,
            string(NULL) AS dim_1,
            string(NULL) AS dim_2,
            CASE {when_clauses} END AS measure
        )""")
    for name, dimension in zip(DIMENSIONS, indicator.dimensions):
        mapping = mapping.withField(name, dimension.value(col(dimension.source)))
    return when(expr(indicator.variable_test), mapping)


def _source_order_key() -> Column:
    """Build a numeric sort key from the GEOID and variable digits. Counties sort before places."""
    digits = translate(substring_index("variable", "_", -2), ascii_letters + "_", "")
    return concat("geoid", lpad(right(digits, lit(5)), 5, "0")).try_cast("bigint")


def _total(indicators: Sequence[Indicator], value: Column) -> Column:
    lenient = indicator_flag(indicators, lambda spec: spec.total is Total.LENIENT_SUM)
    strict = indicator_flag(indicators, lambda spec: spec.total is Total.STRICT_SUM)
    return (
        when(lenient, lenient_sum(value))
        .when(strict, strict_sum(value))
        .otherwise(F.max(value))
    )
