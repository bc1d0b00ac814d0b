"""Time series across releases, accounting for changes to variable codes and labels."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    first,
    lag,
    lit,
    sqrt,
    stack,
    when,
)

from rooftally.functions.labels import extract_table_id, wording
from rooftally.functions.measures import safe_divide, round_measure, value_where
from rooftally.functions.periods import release_of
from rooftally.operators.dedup import distinct_observations, max_row_per_key
from rooftally.operators.joins import join_variables
from rooftally.schemas import DIMENSIONS, OBSERVATION_KEY, VARIABLE_KEY
from rooftally.sources.extracts import filter_observations

_ORIGINS_SCHEMA = (
    "acs_year int, variable string, origin_year int, origin_variable string"
)


def compute_trends(history: DataFrame) -> DataFrame:
    """Compute each published series' yearly change and index (first value = 100) by release."""
    series_keys = ["indicator", "geoid", "geography", *DIMENSIONS]
    release, value = col("release"), col("value")
    points = history.select(
        *series_keys,
        release_of(col("period")).alias("release"),
        col("measure_1").alias("value"),
        "batch",
        "row_id",
    ).dropna(subset=["release", "value"])
    latest_points = max_row_per_key(
        points, [*series_keys, "release"], ["batch", bitwise_not("row_id")]
    )

    window = Window.partitionBy(*series_keys).orderBy(release)
    previous_release = lag(release).over(window)
    yearly_change = (value - lag(value).over(window)) / (release - previous_release)
    return latest_points.select(
        *series_keys,
        release,
        value,
        previous_release.alias("previous_release"),
        yearly_change.alias("yearly_change"),
        safe_divide(100 * value, first(value).over(window)).alias("index_value"),
    )


def with_normalized_labels(catalog: DataFrame) -> DataFrame:
    """Return catalog entries with their ``table_id`` and normalized label (``wording``)."""
    return catalog.select(
        *VARIABLE_KEY,
        "label",
        extract_table_id(col("variable")).alias("table_id"),
        wording(col("label")).alias("wording"),
    )


def compare_releases(
    observations: DataFrame, catalog: DataFrame, old_year: int, new_year: int
) -> DataFrame:
    """Compute each estimate's change between two releases and flag significant changes.

    A change is significant if it exceeds its margin of error. Variables are matched by normalized
    label rather than by code. The margins are only valid for releases whose periods do not overlap.
    """
    is_old = col("acs_year") == old_year
    variable_pairs = (
        with_normalized_labels(catalog.where(col("acs_year").isin(old_year, new_year)))
        .groupBy("table_id", "wording")
        .agg(
            value_where(is_old, "variable").alias("old_variable"),
            value_where(~is_old, "variable").alias("new_variable"),
            ((count_if(is_old) == 1) & (count_if(~is_old) == 1)).alias(
                "is_unambiguous"
            ),
        )
        .where("is_unambiguous")
    )
    stacked_keys = stack(
        lit(2), lit(old_year), "old_variable", lit(new_year), "new_variable"
    )
    crosswalk = variable_pairs.select(
        stacked_keys.alias(*VARIABLE_KEY), "old_variable", "new_variable"
    )

    old_moe = value_where(is_old, "moe")
    new_moe = value_where(~is_old, "moe")
    return (
        join_variables(
            filter_observations(observations, releases=[old_year, new_year]), crosswalk
        )
        .groupBy("geoid", "new_variable", "old_variable")
        .agg(
            value_where(is_old).alias("old_estimate"),
            value_where(~is_old).alias("new_estimate"),
            round_measure(value_where(~is_old) - value_where(is_old)).alias("change"),
            round_measure(sqrt(old_moe * old_moe + new_moe * new_moe)).alias(
                "change_moe"
            ),
        )
        .dropna(subset=["old_estimate", "new_estimate"])
        .withColumnRenamed("new_variable", "variable")
        .withColumn("significant", F.abs("change") > col("change_moe"))
    )


def resolve_series_origins(catalog: DataFrame) -> DataFrame:
    """Map each catalog entry to the earliest entry in its series.

    Entries in consecutive releases are linked by normalized label, falling back to variable code
    when neither has a label match. A series never spans tables, and a table's catalog does not grow
    with data volume, so each table's connected components are computed in a single task.
    """
    entries = with_normalized_labels(catalog)
    # Linking to the smallest code per label yields the same components as linking to every code.
    min_codes = entries.groupBy("acs_year", "table_id", "wording").agg(
        F.min("variable").alias("code")
    )
    for link_col, year_offset in (("predecessor", 1), ("successor", -1)):
        neighbours = min_codes.withColumn("acs_year", col("acs_year") + year_offset)
        entries = entries.join(
            neighbours.withColumnRenamed("code", link_col),
            ["acs_year", "table_id", "wording"],
            "left",
        )
    unmatched_year = when(col("successor").isNull(), col("acs_year"))
    code_window = Window.partitionBy("table_id", "variable").orderBy("acs_year")
    can_link_by_code = lag(unmatched_year).over(code_window) == col("acs_year") - 1
    predecessor = coalesce("predecessor", when(can_link_by_code, col("variable")))
    links = entries.select(
        "table_id", *VARIABLE_KEY, predecessor.alias("predecessor"), "successor"
    )
    return links.groupBy("table_id").applyInPandas(_find_series_roots, _ORIGINS_SCHEMA)


def with_series_origin(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each observation's series origin, which is null for codes missing from the catalog."""
    deduplicated = distinct_observations(observations, "estimate")
    return join_variables(deduplicated, resolve_series_origins(catalog), "left").select(
        *OBSERVATION_KEY, "estimate", "origin_year", "origin_variable"
    )


def _find_series_roots(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one table's entries, using each component's earliest entry as its root."""
    entries = list(zip(links["acs_year"], links["variable"]))
    parents = {entry: entry for entry in entries}

    def find_root(entry: tuple[int, str]) -> tuple[int, str]:
        while parents[entry] != entry:
            parents[entry] = parents[parents[entry]]
            entry = parents[entry]
        return entry

    for (year, code), prev_code, next_code in zip(
        entries, links["predecessor"], links["successor"]
    ):
        for neighbour in ((year - 1, prev_code), (year + 1, next_code)):
            if neighbour in parents:
                earlier_root, later_root = sorted(
                    (find_root((year, code)), find_root(neighbour))
                )
                parents[later_root] = earlier_root
    return pd.DataFrame([(*entry, *find_root(entry)) for entry in entries])
