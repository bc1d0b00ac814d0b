"""Checks on geographic coverage and fetch completeness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_entries,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from rooftally import codes
from rooftally.functions.labels import extract_table_id
from rooftally.functions.measures import estimate_of, zero_if_null
from rooftally.operators.joins import broadcast_if_small, join_variables
from rooftally.schemas import VARIABLE_KEY
from rooftally.sources.extracts import is_fetched_table

_WORD_BITS = 64


def find_incomplete_fetches(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the catalog variables that have not been fetched, per release, geography and table.

    Each variable maps to one bit in its table's bitmap. A geography's observations are then reduced
    to a few integers before the shuffle, and the full set of expected rows is never materialized.
    """
    index = (
        row_number().over(
            Window.partitionBy("acs_year", "table_id").orderBy("variable")
        )
        - 1
    )
    indexed = catalog.withColumn(
        "table_id", extract_table_id(col("variable"))
    ).withColumn("index", index)
    variable_bits = indexed.select(
        *VARIABLE_KEY,
        "table_id",
        concat_ws(" ", "table_id", floor(col("index") / _WORD_BITS)).alias("word"),
        expr(f"shiftleft(1L, index % {_WORD_BITS})").alias("bit"),
    )
    expected = (
        variable_bits.groupBy("acs_year", "table_id")
        .agg(sort_array(collect_list(struct("variable", "word", "bit"))).alias("slots"))
        .withColumn("geo_level", explode(lit(list(codes.TABLES_BY_LEVEL))))
        .filter(is_fetched_table())
    )
    geography_key = ["acs_year", "geoid", "geo_level"]
    bitmap_entries = collect_list(when(col("word").isNotNull(), struct("word", "bits")))
    fetched_bitmaps = (
        join_variables(observations.drop("table_id"), variable_bits, "left")
        .groupBy(*geography_key, "word")
        .agg(bit_or("bit").alias("bits"))
        .groupBy(*geography_key)
        .agg(map_from_entries(bitmap_entries).alias("present"))
    )
    missing_slots = F.filter(
        "slots",
        lambda slot: zero_if_null(try_element_at("present", slot.word)).bitwiseAND(
            slot.bit
        )
        == 0,
    )
    return (
        fetched_bitmaps.join(broadcast_if_small(expected), ["acs_year", "geo_level"])
        .withColumn("missing_variables", missing_slots["variable"])
        .select(
            "acs_year",
            "geoid",
            "table_id",
            "geo_level",
            size("slots").cast("bigint").alias("expected"),
            size("missing_variables").cast("bigint").alias("missing"),
            "missing_variables",
        )
        .filter(col("missing") > 0)
    )


def count_geographies(observations: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Approximate the number of geographies with estimates over a cube of release, table and state.

    HyperLogLog sketches are built once at the finest grain, and only the sketches are merged for
    the coarser groups. With 14 bits the standard error is below one percent.
    """
    dimensions = ["release", "table_id", "state_fips"]
    sketches = (
        observations.filter(col("estimate").isNotNull())
        .groupBy("acs_year", "table_id", "state_fips", "geoid")
        .count()
        .withColumn("release", col("acs_year").cast("string"))
        .groupBy(*dimensions)
        .agg(
            F.sum("count").alias("rows"),
            hll_sketch_agg("geoid", precision_bits).alias("seen"),
        )
    )
    cube_counts = sketches.cube(*dimensions).agg(
        F.sum("rows").alias("raw_rows"),
        hll_sketch_estimate(hll_union_agg("seen")).alias("geographies"),
    )
    return cube_counts.fillna("all", dimensions)


def sample_geographies(
    observations: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of one release's geographies, stratified by state and level.

    Geographies are ranked by a seeded hash, so neither their row counts nor the input order affect
    the sample. Spark keeps only each task's top-ranked rows before the shuffle.
    """
    stratum_key = ["state_fips", "geo_level"]
    geographies = observations.groupBy(*stratum_key, "geoid").agg(
        estimate_of(codes.MEDIAN_HOME_VALUE).alias("home_value"),
        estimate_of(codes.MEDIAN_GROSS_RENT).alias("gross_rent"),
    )
    window = Window.partitionBy(*stratum_key).orderBy(
        xxhash64(lit(seed), "geoid"), "geoid"
    )
    ranked = geographies.withColumn("draw", row_number().over(window))
    stratum_sizes = geographies.groupBy(*stratum_key).agg(
        count("*").alias("population")
    )
    return (
        ranked.filter(col("draw") <= sample_size)
        .join(stratum_sizes, stratum_key)
        .select(*stratum_key, "draw", "geoid", "home_value", "gross_rent", "population")
        .withColumn("weight", col("population") / least("population", lit(sample_size)))
    )
