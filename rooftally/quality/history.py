"""Checks on the published history: conflicting values, missing releases and source mismatches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    lead,
    lit,
    rint,
    size,
    struct,
    when,
    xxhash64,
)

from rooftally.functions.measures import DECIMALS, zero_if_null, round_measure
from rooftally.functions.periods import release_of
from rooftally.functions.text import all_of
from rooftally.operators.dedup import aggregate_by_key
from rooftally.operators.joins import join_salted, join_skewed, split_by_key_membership
from rooftally.operators.shuffles import estimate_num_tasks
from rooftally.schemas import FIGURE_KEY, MEASURES
from rooftally.workspace import checkpoint

# Two values match if their absolute difference is less than this.
_MATCH_TOLERANCE = 10.0**-DECIMALS
# A figure with more rows than this (stored plus derived) is a hot key and is audited by grid cell.
HOT_KEY_ROWS = 256
_FIGURE_JOIN_KEY = ("figure_hash", "figure")
_CELL_COLUMNS = {f"{name}_cell": name for name in MEASURES}


def resolve_revisions(history: DataFrame) -> DataFrame:
    """Return each figure's latest values, its row count, and the row that each merge rule keeps."""
    recency_order = ["batch", bitwise_not("row_id").alias("earliness"), "row_id"]
    versions = aggregate_by_key(
        history.withColumn(
            "version", struct(*(round_measure(col(name)) for name in MEASURES))
        ),
        [*FIGURE_KEY, "version"],
        count("*").alias("copies"),
        F.max(struct(*recency_order, *MEASURES)).alias("newest"),
        F.max(struct("measure_1", *recency_order)).alias("largest"),
    )
    figures = aggregate_by_key(
        versions,
        FIGURE_KEY,
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.max("newest").alias("newest"),
        F.max("largest").alias("largest"),
    )
    return figures.select(
        *FIGURE_KEY,
        *(f"newest.{name}" for name in MEASURES),
        "copies",
        "versions",
        col("newest.row_id").alias("newest_row_id"),
        col("largest.row_id").alias("largest_row_id"),
    )


def find_gaps(history: DataFrame, last_release: int) -> DataFrame:
    """Find ranges of missing releases in each series, from its first up to ``last_release``."""
    series_key = ["indicator", "geoid", "geography"]
    releases = (
        history.select(*series_key, release_of(col("period")).alias("release"))
        .filter(col("release") <= last_release)
        .distinct()
    )
    window = Window.partitionBy(*series_key).orderBy("release")
    next_release = lead("release", default=last_release + 1).over(window)
    return (
        releases.select(
            *series_key,
            (col("release") + 1).alias("first_missing"),
            (next_release - 1).alias("last_missing"),
        )
        .filter(col("first_missing") <= col("last_missing"))
        .withColumn("lapsed", col("last_missing") == last_release)
    )


def audit_history(history: DataFrame, derived: DataFrame) -> DataFrame:
    """For each history row, count its figure's distinct ``derived`` values and check for a match.

    Most figures have few rows and are compared in a single shuffle. Places that share a name create
    hot keys with many values on both sides; only those keys need extra shuffles to handle the skew.
    Scans both DataFrames several times.
    """
    figure_keys = history.select(*FIGURE_KEY).union(derived.select(*FIGURE_KEY))
    key_hash = xxhash64(*FIGURE_KEY).alias("figure_hash")
    hot_keys = checkpoint(
        figure_keys.groupBy(key_hash).count().filter(col("count") > HOT_KEY_ROWS)
    )
    num_tasks = estimate_num_tasks(figure_keys)
    if hot_keys.isEmpty():
        return _audit_by_figure(history, derived, num_tasks)
    hashed_dfs = (df.select("*", key_hash) for df in (history, derived))
    hot_dfs, cold_dfs = zip(
        *(split_by_key_membership(df, hot_keys, ["figure_hash"]) for df in hashed_dfs)
    )
    return _audit_by_figure(*cold_dfs, num_tasks).unionByName(
        _audit_by_cell(*map(checkpoint, hot_dfs))
    )


def _audit_by_figure(
    history: DataFrame, derived: DataFrame, num_tasks: int
) -> DataFrame:
    """Compare all values of each figure. Partitioning by geography improves shuffle compression."""
    is_source = col("is_source")
    history_rows = history.select(
        *FIGURE_KEY, *MEASURES, "row_id", lit(False).alias("is_source")
    )
    source_rows = derived.select(*FIGURE_KEY, *MEASURES, lit(True).alias("is_source"))
    combined = history_rows.unionByName(source_rows, allowMissingColumns=True)
    figures = aggregate_by_key(
        combined.repartition(num_tasks, "geoid", "geography", "period"),
        FIGURE_KEY,
        array_distinct(collect_list(when(is_source, struct(*MEASURES)))).alias(
            "offered"
        ),
        collect_list(when(~is_source, struct("row_id", *MEASURES))).alias("stored"),
    )
    source_count = size("offered").cast("bigint")
    return figures.select("indicator", "period", "offered", inline("stored")).select(
        "row_id",
        "indicator",
        "period",
        *_audit_result_columns(source_count, col("offered")),
    )


def _audit_by_cell(history: DataFrame, derived: DataFrame) -> DataFrame:
    """Bin each figure's values into a fine grid and compare only the same or adjacent cells."""
    sources = checkpoint(_with_figure_key(derived, *MEASURES).distinct())
    source_stats = sources.groupBy(*_FIGURE_JOIN_KEY).agg(
        count("*").alias("sources"),
        struct(*(F.max(name).alias(name) for name in MEASURES)).alias("sole_source"),
    )
    cell_candidates = checkpoint(_candidate_sources_by_cell(sources))

    history_rows = _with_figure_key(history, "row_id", *MEASURES)
    history_rows = join_salted(
        history_rows, source_stats, _FIGURE_JOIN_KEY, "left", spread_by="row_id"
    )
    history_rows = history_rows.withColumns(
        {cell: _grid_cell(col(name)) for cell, name in _CELL_COLUMNS.items()}
    )
    history_rows = join_skewed(
        history_rows,
        cell_candidates,
        [*_FIGURE_JOIN_KEY, *_CELL_COLUMNS],
        "left",
        spread_by="row_id",
    )
    candidates = when(col("sources") == 1, array("sole_source")).otherwise(
        col("nearby")
    )
    result_columns = _audit_result_columns(zero_if_null(col("sources")), candidates)
    return history_rows.select(
        "row_id", "figure.indicator", "figure.period", *result_columns
    )


def _audit_result_columns(source_count: Column, candidates: Column) -> list[Column]:
    """Build the ``sources`` and ``status`` columns from a row's candidate source values."""
    has_match = exists(
        candidates,
        lambda source: all_of(
            _values_match(source[name], col(name)) for name in MEASURES
        ),
    )
    status = (
        when(source_count == 0, "no_source")
        .when(has_match, "match")
        .otherwise("differs")
    )
    return [source_count.alias("sources"), status.alias("status")]


def _candidate_sources_by_cell(sources: DataFrame) -> DataFrame:
    """Collect the candidate matches for each grid cell, for figures with multiple sources."""
    multi_source_keys = checkpoint(
        sources.groupBy("figure_hash").count().filter("count > 1")
    )
    candidates = join_skewed(
        sources, multi_source_keys, ["figure_hash"], spread_by="measure_1"
    )
    for cell, name in _CELL_COLUMNS.items():
        cells_in_tolerance = array(
            *(_grid_cell(col(name) + sign * _MATCH_TOLERANCE) for sign in (-1, 1))
        )
        candidates = candidates.withColumn(
            cell, explode(array_distinct(cells_in_tolerance))
        )
    values = collect_list(struct(*MEASURES))
    return candidates.groupBy(*_FIGURE_JOIN_KEY, *_CELL_COLUMNS).agg(
        values.alias("nearby")
    )


def _with_figure_key(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` with a null-safe struct join key, preceded by a hash for fast sorting."""
    join_key = [
        xxhash64(*FIGURE_KEY).alias("figure_hash"),
        struct(*FIGURE_KEY).alias("figure"),
    ]
    return df.select(*join_key, *columns)


def _grid_cell(value: Column) -> Column:
    """Return the ID of the value's grid cell. All nulls map to the same cell."""
    return xxhash64(rint(value / (10 * _MATCH_TOLERANCE)))


def _values_match(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right) | (F.abs(left - right) < _MATCH_TOLERANCE)
