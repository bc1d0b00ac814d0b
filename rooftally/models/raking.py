"""Rake tract home value brackets to match both tract totals and county bracket counts.

Given a county's bracket factors, each tract's factor is determined by its total. This leaves eight
unknowns per county, which Newton's method solves in a few iterations where iterative proportional
fitting needs hundreds. Its inputs are sums over tracts, so a county too large for one task is
aggregated in blocks, with one pass per iteration. All other counties finish in the first pass.
"""

import logging
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    concat,
    exp,
    get,
    greatest,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    zip_with,
)

from rooftally import schemas
from rooftally.codes import COUNTY, HOMES_BY_VALUE, OWNED_HOMES, TRACT
from rooftally.functions.measures import estimate_of
from rooftally.operators.blocks import (
    list_array_to_matrix,
    matrix_to_list_array,
    block_id,
    count_blocks,
)
from rooftally.operators.dedup import aggregate_by_key
from rooftally.operators.joins import join_skewed
from rooftally.schemas import COUNTY_KEY, DOUBLE, TEXT
from rooftally.sources.extracts import filter_observations
from rooftally.sources.versioned import VersionedTable
from rooftally.workspace import checkpoint

logger = logging.getLogger(__name__)

# Added to every count, since scaling cannot adjust a zero.
SMOOTHING = 0.5
# Convergence threshold: the maximum relative error allowed in any county bracket.
TOLERANCE = 1e-10
_MAX_STEPS_IN_TASK = 200

_COUNTY_COLUMNS = list(COUNTY_KEY)


@dataclass(frozen=True)
class Raking:
    """Raking result: the raked ``units`` per tract and bracket, and ``unconverged`` counties."""

    units: DataFrame
    unconverged: DataFrame


def rake_brackets(
    observations: DataFrame,
    release: int,
    block_tracts: int = 50_000,
    max_passes: int = 40,
) -> Raking:
    """Rake tracts that have owned homes, in counties whose bracket counts are all positive."""
    filtered = filter_observations(
        observations,
        releases=[release],
        levels=[COUNTY, TRACT],
        variables=[OWNED_HOMES, *HOMES_BY_VALUE],
    )
    # Raking targets require a county FIPS code; tract bracket counts are matched by geoid.
    is_target = (col("geo_level") == COUNTY) | (col("variable") == OWNED_HOMES)
    filtered = filtered.filter(~is_target | col("county_fips").isNotNull())
    counts = array(*(greatest(estimate_of(code), lit(0.0)) for code in HOMES_BY_VALUE))
    geographies = checkpoint(
        aggregate_by_key(
            filtered,
            ["geoid", "geo_level", "state_fips"],
            F.max("county_fips").alias("county_fips"),
            estimate_of(OWNED_HOMES).alias("total"),
            counts.alias("counts"),
        )
    )
    counties = (
        filter_observations(geographies, levels=[COUNTY])
        .filter(array_min("counts") > 0)
        .groupBy(*_COUNTY_COLUMNS)
        .agg(F.max("counts").alias("target"))
        .withColumn("log_factors", array_repeat(lit(0.0), len(HOMES_BY_VALUE)))
    )
    initial_counts = transform("counts", lambda count: count + SMOOTHING).alias("start")
    tracts = filter_observations(geographies, levels=[TRACT]).filter(col("total") > 0)
    tracts = tracts.select(*_COUNTY_COLUMNS, "geoid", "total", initial_counts)

    fitted = _fit_factors(tracts, counties, block_tracts, max_passes)
    weights = zip_with(
        "start", "log_factors", lambda count, factor: count * exp(factor)
    )
    scale = col("total") / aggregate("weights", lit(0.0), lambda acc, x: acc + x)
    units = (
        join_skewed(tracts, fitted, _COUNTY_COLUMNS, spread_by="geoid")
        .withColumn("weights", weights)
        .withColumn("scale", scale)
        .select("*", posexplode(lit(list(HOMES_BY_VALUE))).alias("bracket", "variable"))
        .select(
            "geoid",
            "variable",
            get("start", "bracket").alias("start_units"),
            (get("weights", "bracket") * col("scale")).alias("raked_units"),
        )
    )
    return Raking(
        units, fitted.filter(col("miss") > TOLERANCE).select(*_COUNTY_COLUMNS, "miss")
    )


def unconverged_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the table of counties that did not converge, with their relative error."""
    schema = schemas.schema(state_fips=TEXT, county_fips=TEXT, miss=DOUBLE)
    return VersionedTable(spark, f"{base_dir}/unconverged_counties", schema)


def _fit_factors(
    tracts: DataFrame, counties: DataFrame, block_tracts: int, max_passes: int
) -> DataFrame:
    """Fit each county's ``log_factors`` and report the last measured relative error as ``miss``."""
    blocks = (
        join_skewed(
            tracts,
            count_blocks(tracts, _COUNTY_COLUMNS, block_tracts),
            _COUNTY_COLUMNS,
            spread_by="geoid",
        )
        .groupBy(*_COUNTY_COLUMNS, "blocks", block_id("geoid"))
        .agg(collect_list(struct("start", "total")).alias("tracts"))
    )
    products_udf = arrow_udf(
        _compute_block_products, "log_factors array<double>, products array<double>"
    )
    update_udf = arrow_udf(
        _update_county_factors, "log_factors array<double>, miss double"
    )
    converged = []
    for _ in range(max_passes):
        updated = checkpoint(
            blocks.join(counties, _COUNTY_COLUMNS)
            .withColumn(
                "sums",
                products_udf("tracts", "target", "log_factors", col("blocks") == 1),
            )
            .groupBy(*_COUNTY_COLUMNS, "target")
            .agg(collect_list("sums").alias("sums"))
            .withColumn("step", update_udf("sums", "target"))
            .select(*_COUNTY_COLUMNS, "target", "step.*")
        )
        converged.append(updated.filter(col("miss") <= TOLERANCE))
        counties = updated.filter(col("miss") > TOLERANCE)
        if counties.isEmpty():
            return reduce(DataFrame.union, converged)
    count, worst_county = counties.agg(
        F.count("*"), max_by(concat(*_COUNTY_COLUMNS), "miss")
    ).first()
    logger.warning(
        "Raking did not converge in %d counties; %s misses by most", count, worst_county
    )
    return reduce(DataFrame.union, converged, counties)


def _compute_block_products(
    tracts: pa.Array, target: pa.Array, log_factors: pa.Array, is_whole_county: pa.Array
) -> pa.Array:
    """Compute block ``products`` from the county factors, solving single-block counties first.

    These are the pairwise products of bracket shares, weighted by tract total and summed per block.
    """
    sizes = np.asarray(tracts.value_lengths())
    flat = tracts.flatten()
    initial_counts = list_array_to_matrix(flat.field("start"))
    totals = np.asarray(flat.field("total"))
    factors = list_array_to_matrix(log_factors).copy()
    can_update = np.asarray(is_whole_county)
    for steps_left in reversed(range(_MAX_STEPS_IN_TASK)):
        shares = initial_counts * np.repeat(np.exp(factors), sizes, axis=0)
        shares /= shares.sum(axis=1, keepdims=True)
        product_rows = [
            _sum_segments(shares * (totals * share)[:, None], sizes)
            for share in shares.T
        ]
        products = np.stack(product_rows, axis=1)
        steps, errors = _newton_steps(products, list_array_to_matrix(target))
        update_mask = can_update & (errors > TOLERANCE)
        if not (steps_left and update_mask.any()):
            break
        factors[update_mask] += steps[update_mask]
    columns = [matrix_to_list_array(factors), matrix_to_list_array(products)]
    return pa.StructArray.from_arrays(columns, ["log_factors", "products"])


def _update_county_factors(sums: pa.Array, target: pa.Array) -> pa.Array:
    """Sum each county's block products and apply one Newton step."""
    sizes = np.asarray(sums.value_lengths())
    flat = sums.flatten()
    targets = list_array_to_matrix(target)
    products = _sum_segments(
        list_array_to_matrix(flat.field("products")), sizes
    ).reshape(*targets.shape, -1)
    steps, errors = _newton_steps(products, targets)
    factors = (
        list_array_to_matrix(flat.field("log_factors"))[np.cumsum(sizes) - 1] + steps
    )
    return pa.StructArray.from_arrays(
        [matrix_to_list_array(factors), errors], ["log_factors", "miss"]
    )


def _newton_steps(
    products: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each county's Newton step for the log factors and its current maximum relative error.

    Damping a step of range r by log(1 + r) / r guarantees descent, which avoids the extra
    passes of a line search.
    """
    current_totals = products.sum(axis=2)
    scaled_targets = (
        targets * (current_totals.sum(axis=1) / targets.sum(axis=1))[:, None]
    )
    # Scaling all factors equally has no effect; the constant term removes that singularity.
    hessian = (
        current_totals[:, None] * np.eye(current_totals.shape[1])
        - products
        + current_totals.mean(1)[:, None, None]
    )
    steps = np.linalg.solve(hessian, (scaled_targets - current_totals)[..., None])[
        ..., 0
    ]
    step_range = np.maximum(np.ptp(steps, axis=1, keepdims=True), np.finfo(float).tiny)
    return steps * (np.log1p(step_range) / step_range), np.abs(
        current_totals / scaled_targets - 1
    ).max(axis=1)


def _sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)
