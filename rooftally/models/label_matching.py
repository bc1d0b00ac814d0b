"""Fuzzy matching of variables to their predecessors when labels change between releases."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    asinh,
    avg,
    col,
    count,
    covar_pop,
    exp,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    stack,
    stddev_pop,
    xxhash64,
)

from rooftally.analysis.trends import with_normalized_labels
from rooftally.functions.labels import extract_table_id
from rooftally.functions.measures import zero_if_null, safe_divide
from rooftally.operators.dedup import distinct_observations
from rooftally.operators.joins import broadcast_if_few
from rooftally.schemas import VARIABLE_KEY
from rooftally.workspace import checkpoint

# Minimum Jaccard similarity between two labels' word sets for them to form a candidate pair.
MIN_SIMILARITY = 0.5
# Number of hash buckets (panels) for geographies; a variable is summarised by its mean in each.
PANELS = 128

_TABLE_KEY = ["acs_year", "table_id"]
_PAIR_KEY = ["acs_year", "variable", "old_variable"]


def suggest_predecessors(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each variable with a new label to the likeliest one whose label was just retired.

    ``score`` is the mean of three signals in [0, 1]: label word overlap, closeness of the
    estimates, and their correlation across geographies. Each old variable is matched at most
    once, so a variable that is truly new gets no row.
    """
    candidates_df = checkpoint(_find_similar_labels(catalog))
    signal_cols = ["label_similarity", "level_agreement", "pattern_agreement"]
    scored_df = candidates_df.join(
        _score_estimate_agreement(observations, candidates_df), _PAIR_KEY, "left"
    ).select(
        *_PAIR_KEY,
        "label",
        "old_label",
        *signal_cols,
        F.round(
            sum(zero_if_null(col(name)) for name in signal_cols) / len(signal_cols), 6
        ).alias("score"),
        (col("variable") != col("old_variable")).alias("code_changed"),
    )
    by_table = scored_df.groupBy("acs_year", extract_table_id(col("variable")))
    return by_table.applyInPandas(_match_greedily, scored_df.schema)


def _match_greedily(pairs: pd.DataFrame) -> pd.DataFrame:
    """Greedily select one-to-one matches from a table's candidate pairs, highest score first."""
    sort_cols = ["score", "code_changed", "variable", "old_variable"]
    matched_new = set()
    matched_old = set()
    selected_indices = []
    for pair in pairs.sort_values(
        sort_cols, ascending=[False, True, True, True]
    ).itertuples():
        if pair.variable not in matched_new and pair.old_variable not in matched_old:
            matched_new.add(pair.variable)
            matched_old.add(pair.old_variable)
            selected_indices.append(pair.Index)
    return pairs.loc[selected_indices]


def _find_similar_labels(catalog: DataFrame) -> DataFrame:
    """Return pairs of new and retired labels in the same table that meet ``MIN_SIMILARITY``.

    Uses prefix filtering: similar labels must share one of their rarest words, so only those
    words are used as join keys.
    """
    words = array_distinct(
        regexp_extract_all("wording", lit(r"[\p{L}\d]+(?:[.,]\d+)*"), 0)
    )
    current_df = with_normalized_labels(catalog).withColumn("words", words)
    previous_df = current_df.withColumn("acs_year", col("acs_year") + 1)
    unmatched_dfs = [
        left.join(right, [*_TABLE_KEY, "wording"], "left_anti").withColumn(
            "is_new", lit(is_new)
        )
        for left, right, is_new in (
            (current_df, previous_df, True),
            (previous_df, current_df, False),
        )
    ]
    word_frequency = count("*").over(Window.partitionBy(*_TABLE_KEY, "word"))
    rarity_window = Window.partitionBy(*_TABLE_KEY, "is_new", "variable").orderBy(
        "uses", "word"
    )
    rare_words_df = (
        unmatched_dfs[0]
        .union(unmatched_dfs[1])
        .withColumn("word", explode("words"))
        .withColumn("uses", word_frequency)
        .withColumn("rarer_words", row_number().over(rarity_window) - 1)
        .where(col("rarer_words") <= (1 - MIN_SIMILARITY) * size("words"))
        .select(*_TABLE_KEY, "word", "is_new", "variable", "label", "words")
    )
    rare_words_df = checkpoint(rare_words_df)
    rename_map = {name: f"old_{name}" for name in ("variable", "label", "words")}
    old_words_df = rare_words_df.where("NOT is_new").withColumnsRenamed(rename_map)
    intersection_size = size(array_intersect("words", "old_words"))
    return (
        rare_words_df.where("is_new")
        .join(old_words_df, [*_TABLE_KEY, "word"])
        .withColumn(
            "label_similarity",
            intersection_size / size(array_union("words", "old_words")),
        )
        .where(col("label_similarity") >= MIN_SIMILARITY)
        .select(*_PAIR_KEY, "label", "old_label", "label_similarity")
        .distinct()
    )


def _score_estimate_agreement(
    observations: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Score how well each pair's estimates agree, comparing by panel rather than by geography."""
    stacked_keys = stack(
        lit(2), "acs_year", "variable", col("acs_year") - 1, "old_variable"
    )
    keys_df = broadcast_if_few(candidates_df.select(stacked_keys.alias(*VARIABLE_KEY)))
    estimates_df = observations.dropna(subset=["estimate"]).join(
        keys_df, list(VARIABLE_KEY), "left_semi"
    )
    levels_df = checkpoint(
        distinct_observations(estimates_df, "estimate")
        .groupBy(*VARIABLE_KEY, pmod(xxhash64("geoid"), lit(PANELS)).alias("panel"))
        .agg(avg(asinh("estimate")).alias("level"))
    )
    old_levels_df = levels_df.withColumn(
        "acs_year", col("acs_year") + 1
    ).withColumnsRenamed({"variable": "old_variable", "level": "old_level"})
    stddev_product = stddev_pop("level") * stddev_pop("old_level")
    correlation = safe_divide(
        greatest(covar_pop("level", "old_level"), lit(0.0)), stddev_product
    )
    return (
        candidates_df.join(levels_df, list(VARIABLE_KEY))
        .join(old_levels_df, ["acs_year", "old_variable", "panel"])
        .groupBy(*_PAIR_KEY)
        .agg(
            exp(-avg(F.abs(col("level") - col("old_level")))).alias("level_agreement"),
            correlation.alias("pattern_agreement"),
        )
    )
