"""Join helpers that check input size before broadcasting and avoid Cartesian products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from rooftally.files import file_size
from rooftally.operators.blocks import count_blocks
from rooftally.schemas import OBSERVATION_KEY, VARIABLE_KEY

# Broadcast thresholds: bytes on disk, number of narrow rows, and number of 64-bit hashes.
BROADCAST_BYTES = 4 * 1024 * 1024
BROADCAST_ROWS = 200_000
BROADCAST_HASHES = 4_000_000
# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 50_000
BUSY_KEYS = 200_000


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup's input files total at most ``max_bytes``.

    Intended for DataFrames with at most a few rows per source row. Larger lookups and those with
    no input files fall back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    total_bytes = 0
    for path in lookup.inputFiles():
        total_bytes += file_size(lookup.sparkSession, path)
        if total_bytes > max_bytes:
            return lookup
    return broadcast(lookup) if total_bytes else lookup


def broadcast_if_few(summary: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if a narrow, cheap-to-count DataFrame has at most ``max_rows`` rows."""
    return broadcast(summary) if summary.count() <= max_rows else summary


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join ``rows`` to a cheap-to-count ``lookup``, broadcasting if small and salting otherwise."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how, spread_by=spread_by)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys in ``rows`` by ``spread_by``.

    Only hot keys are salted, and their lookup rows replicated, in proportion to their row count.
    Spark's own skew handling does not help when the lookup was just aggregated by the same keys.
    """
    # Count keys by hash to keep rows narrow; a collision only causes an extra key to be salted.
    rows, lookup = (
        side.withColumn("_hash", xxhash64(*keys)) for side in (rows, lookup)
    )
    hot_keys = broadcast(_find_hot_key_hashes(rows))

    num_salts = coalesce("_salts", lit(1))
    # Include the partition ID so that duplicate rows can get different salts.
    salt = pmod(xxhash64(spread_by, spark_partition_id()), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_rows, replicated_lookup = (
        side.join(hot_keys, "_hash", "left")
        .withColumn("_salt", salt_expr)
        .drop("_hash", "_salts")
        for side, salt_expr in ((rows, salt), (lookup, all_salts))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def split_by_key_membership(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    dealt_by: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` may occur in ``lookup`` and those whose keys do not.

    ``lookup`` should be cheap to count. Keys are compared by null-safe hash. Millions of hashes can
    be broadcast, which filters rows during the scan; larger sets fall back to a shuffle join.

    ``dealt_by`` names a hash bucket column in both DataFrames that ``rows`` is already partitioned
    by, with a few keys per bucket. If set, only the lookup hashes are shuffled, at any size.
    """
    key_hash = xxhash64(*keys)
    if dealt_by:
        buckets = lookup.groupBy(col(dealt_by).alias("_dealt"))
        hashes = buckets.agg(collect_set(key_hash).alias("_wanted")).hint(
            "shuffle_hash"
        )
        condition = (col(dealt_by) == col("_dealt")) & array_contains(
            "_wanted", key_hash
        )
    else:
        hashes = lookup.select(key_hash.alias("_wanted")).distinct()
        if lookup.count() <= BROADCAST_HASHES:
            hashes = broadcast(hashes)
        condition = key_hash == col("_wanted")
    return rows.join(hashes, condition, "left_semi"), rows.join(
        hashes, condition, "left_anti"
    )


def filter_observations_by_keys(
    observations: DataFrame, lookup: DataFrame, *columns: str
) -> DataFrame:
    """Return the key and ``columns`` of the distinct observations whose key is in ``lookup``."""
    keys = list(OBSERVATION_KEY)
    candidates, _ = split_by_key_membership(observations, lookup, keys)
    return (
        candidates.select(*keys, *columns)
        .distinct()
        .join(lookup.select(*keys).distinct(), keys)
    )


def join_variables(
    rows: DataFrame, variables: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join catalog metadata on release and code, since codes are renumbered between releases."""
    return rows.join(broadcast_if_small(variables), list(VARIABLE_KEY), how)


def with_state_names(rows: DataFrame, state_names: DataFrame) -> DataFrame:
    """Add ``state_name`` and ``state_abbr``; both are null for states missing from the lookup."""
    return rows.join(broadcast_if_small(state_names), "state_fips", "left")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, matching ``groupBy`` semantics."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_on_prefix(
    texts: DataFrame, prefixes: DataFrame, keys: Sequence[str], text: str, prefix: str
) -> DataFrame:
    """Join on ``keys`` where ``text`` starts with a non-empty ``prefix``.

    Each text is truncated to every distinct prefix length and then equi-joined, so the cost
    scales with the number of lengths and matches rather than texts times prefixes.
    """
    valid_prefixes = prefixes.filter(col(prefix) != "")
    lengths = valid_prefixes.select(*keys, length(prefix).alias("_length")).distinct()
    candidates = (
        join_skewed(texts, lengths, keys, spread_by=text)
        .filter(col("_length") <= length(text))
        .withColumn(prefix, F.left(col(text), col("_length")))
    )
    return candidates.drop("_length").join(valid_prefixes, [*keys, prefix])


def _find_hot_key_hashes(rows: DataFrame) -> DataFrame:
    """Return each ``_hash`` that needs more than one salt, with its salt count as ``_salts``.

    The number of rows per salt is increased until the result is small enough to broadcast.
    """
    rows_per_salt = ROWS_PER_SALT
    while True:
        hot_keys = count_blocks(rows, ["_hash"], rows_per_salt).filter("blocks > 1")
        collected = hot_keys.limit(BUSY_KEYS + 1).toArrow()
        if len(collected) <= BUSY_KEYS:
            return rows.sparkSession.createDataFrame(collected).toDF("_hash", "_salts")
        rows_per_salt *= 8
