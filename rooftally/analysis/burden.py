"""Cost burden metrics for households that spend 30 percent or more of their income on housing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from rooftally.codes import COST_BURDEN_CODES, COST_BURDEN_SHARES, COUNTY
from rooftally.functions.labels import (
    parent_path,
    segment,
    split_label,
    extract_table_id,
    strip_colons,
)
from rooftally.functions.measures import (
    estimate_of,
    safe_divide,
    round_measure,
    proportion_moe,
)
from rooftally.operators.joins import join_variables
from rooftally.operators.ranking import with_rank_counts
from rooftally.schemas import VARIABLE_KEY
from rooftally.sources.extracts import filter_observations
from rooftally.workspace import checkpoint

BURDEN_BY_INCOME_TABLE = "B25106"


def cost_burden_share(population: str) -> Column:
    """Return an aggregate expression for the cost-burdened share of ``population``.

    Expects rows grouped by geography and release. The result is null if either component is null.
    """
    moderate, severe = COST_BURDEN_SHARES[population]
    return estimate_of(moderate) + estimate_of(severe)


def rank_counties_by_burden(observations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most cost-burdened counties per state, release and population.

    Tied counties share a rank and are all kept.
    """
    id_cols = ["acs_year", "geoid", "state_fips"]
    shares = checkpoint(
        filter_observations(observations, levels=[COUNTY], variables=COST_BURDEN_CODES)
        .groupBy(*id_cols)
        .agg(
            *(
                round_measure(cost_burden_share(name)).alias(name)
                for name in COST_BURDEN_SHARES
            )
        )
        .unpivot(id_cols, list(COST_BURDEN_SHARES), "population", "percentage")
        .dropna(subset=["percentage"])
    )
    national_keys = ["acs_year", "population"]
    ranked = with_rank_counts(
        shares,
        "percentage",
        {"state": [*national_keys, "state_fips"], "national": national_keys},
    )
    return ranked.select(
        "acs_year",
        "population",
        "geoid",
        "state_fips",
        "percentage",
        *(
            (col(f"{scope}.above") + 1).alias(f"{scope}_rank")
            for scope in ("state", "national")
        ),
    ).filter(col("state_rank") <= top_n)


def compute_burden_rates(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the cost burden rate and margin of error per county, tenure and income bracket."""
    path = col("path")
    entries = catalog.filter(
        extract_table_id(col("variable")) == BURDEN_BY_INCOME_TABLE
    ).select(*VARIABLE_KEY, strip_colons(col("label")).alias("path"))
    is_burdened = (size(split_label(path)) == 5) & segment(path, 5).startswith(
        "30 percent"
    )
    burden_lines = entries.filter(is_burdened).select(
        "acs_year",
        col("variable").alias("line"),
        segment(path, 3).alias("tenure"),
        segment(path, 4).alias("income_bracket"),
        parent_path(path).alias("path"),
    )
    rate_variables = burden_lines.withColumn("variable", col("line")).unionByName(
        burden_lines.join(entries, ["acs_year", "path"])
    )

    counties = filter_observations(
        observations, tables=[BURDEN_BY_INCOME_TABLE], levels=[COUNTY]
    )
    is_numerator = col("variable") == col("line")
    value = struct("variable", "estimate", "moe")
    pairs = (
        join_variables(counties, rate_variables)
        .groupBy("acs_year", "geoid", "line", "tenure", "income_bracket")
        .agg(
            F.min(when(is_numerator, value)).alias("part"),
            F.min(when(~is_numerator, value)).alias("whole"),
        )
    )
    numer, denom = col("part"), col("whole")
    return pairs.filter(numer.isNotNull()).select(
        "acs_year",
        "geoid",
        col("line").alias("variable"),
        "tenure",
        "income_bracket",
        numer.estimate.alias("burdened"),
        denom.estimate.alias("households"),
        safe_divide(100 * numer.estimate, denom.estimate).alias("rate"),
        (
            100 * proportion_moe(numer.estimate, numer.moe, denom.estimate, denom.moe)
        ).alias("rate_moe"),
    )
