"""Detect implausible changes in estimates between releases, such as misplaced decimal points."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from rooftally.functions.measures import value_where
from rooftally.operators.ranking import with_exact_median
from rooftally.operators.shuffles import OBSERVATIONS_PER_TASK, estimate_num_tasks
from rooftally.schemas import OBSERVATION_KEY
from rooftally.sources.extracts import get_distinct_releases
from rooftally.workspace import checkpoint

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
MIN_SPREAD = 1e-6

# Each variable and level is salted into one bucket per this many tasks.
_TASKS_PER_BLOCK = 64
_YEAR_PAIR_SCHEMA = "struct<acs_year:int,previous:double,estimate:double>"


def find_outlier_changes(observations: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Find year-over-year changes whose absolute robust z-score exceeds ``threshold``.

    Scores are relative to the median log change for the same variable, release and geography level.
    """
    pairs = _pair_with_previous_year(observations.filter(col("estimate") > 0))
    # Sketch aggregation sorts by group key; one hash sorts several times faster than three columns.
    keyed = pairs.withColumn("peers", xxhash64("acs_year", "geo_level", "variable"))
    log_change = log(col("estimate") / col("previous"))
    deviation = log_change - col("usual")
    with_median = with_exact_median(keyed, "peers", log_change, "usual")
    mad = when(col("spread") >= MIN_SPREAD, col("spread"))
    return (
        with_exact_median(with_median, "peers", F.abs(deviation), "spread")
        .select(*pairs.columns, (deviation / (MAD_TO_SIGMA * mad)).alias("score"))
        .filter(F.abs("score") > threshold)
    )


def _pair_with_previous_year(observations: DataFrame) -> DataFrame:
    """Pair each estimate with the previous year's, using a checkpoint with one row per series.

    Each partition holds many geographies but few variables, so a task can build the sketches for
    its peer groups in memory without sorting its rows first.
    """
    years = get_distinct_releases(observations)
    column_by_year = {year: f"estimate_{index}" for index, year in enumerate(years)}
    num_tasks = estimate_num_tasks(observations, rows_per_task=OBSERVATIONS_PER_TASK)
    salt = pmod(xxhash64("geoid"), lit(ceil(num_tasks / _TASKS_PER_BLOCK)))
    pivot_exprs = (
        value_where(col("acs_year") == year).alias(column_by_year[year])
        for year in years
    )
    pivoted = checkpoint(
        observations.withColumn("block", salt)
        .repartition(num_tasks, "variable", "geo_level", "block")
        .groupBy("geoid", "variable", "geo_level", "block")
        .agg(struct(*pivot_exprs).alias("values"))
        .select("geoid", "variable", "geo_level", "values.*")
    )
    year_pairs = [
        struct(lit(year), column_by_year[year - 1], column_by_year[year]).cast(
            _YEAR_PAIR_SCHEMA
        )
        for year in years
        if year - 1 in column_by_year
    ]
    return (
        pivoted.select(
            "*", inline(array(*year_pairs).cast(f"array<{_YEAR_PAIR_SCHEMA}>"))
        )
        .dropna(subset=["previous", "estimate"])
        .select(*OBSERVATION_KEY, "geo_level", "previous", "estimate")
    )
