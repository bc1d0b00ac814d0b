"""Constant-quality home value index, robust to tracts being added, dropped or suppressed.

Log values are modelled with tract and release fixed effects. Demeaning by tract removes the tract
effects and leaves one normal equation per county and release, whose terms are simple sums over
tracts. Spark aggregates those sums, so each task only has to solve a small linear system.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    log,
    size,
    struct,
)

from rooftally.codes import MEDIAN_HOME_VALUE, TRACT
from rooftally.operators.dedup import aggregate_by_key
from rooftally.schemas import COUNTY_KEY
from rooftally.sources.extracts import filter_observations

_INDEX_SCHEMA = "state_fips string, county_fips string, acs_year int, tracts long, index_value double"


def constant_quality_index(
    observations: DataFrame, variable: str = MEDIAN_HOME_VALUE
) -> DataFrame:
    """Return each county's index by release (first = 100), null if no tracts link to the first."""
    values_df = filter_observations(
        observations, levels=[TRACT], variables=[variable]
    ).filter("estimate > 0")
    point = struct("acs_year", log("estimate").alias("log_value"))
    tracts_df = aggregate_by_key(
        values_df, [*COUNTY_KEY, "geoid"], collect_set(point).alias("series")
    )
    log_sum = aggregate("series.log_value", lit(0.0), lambda acc, x: acc + x)
    terms = (
        tracts_df.withColumn("mean", log_sum / size("series"))
        .select("*", inline("series"))
        .withColumn("other_year", explode("series.acs_year"))
        .groupBy(*COUNTY_KEY, "acs_year", "other_year")
        .agg(
            count("*").alias("tracts"),
            F.sum(1 / size("series")).alias("overlap"),
            F.sum(col("log_value") - col("mean")).alias("excess"),
        )
    )
    return terms.groupBy(*COUNTY_KEY).applyInArrow(_solve_county, _INDEX_SCHEMA)


def _solve_county(terms: pa.Table) -> pa.Table:
    year = terms["acs_year"].to_numpy()
    other_year = terms["other_year"].to_numpy()
    releases = terms.filter(year == other_year).sort_by("acs_year")
    years = releases["acs_year"].to_numpy()
    normal_matrix = np.diag(releases["tracts"].to_numpy().astype(float))
    normal_matrix[years.searchsorted(year), years.searchsorted(other_year)] -= terms[
        "overlap"
    ].to_numpy()

    # Fixing the base release's effect at zero identifies the effects of releases connected to it.
    is_free = np.linalg.matrix_power(normal_matrix != 0, len(years))[0] & (
        years != years[0]
    )
    effects = np.where(years == years[0], 0.0, np.nan)
    effects[is_free] = np.linalg.solve(
        normal_matrix[np.ix_(is_free, is_free)], releases["excess"].to_numpy()[is_free]
    )
    index_values = pa.array(100 * np.exp(effects), mask=np.isnan(effects))
    return releases.select([*COUNTY_KEY, "acs_year", "tracts"]).append_column(
        "index_value", index_values
    )
