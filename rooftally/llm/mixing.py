"""Mix sources to target weights using Efraimidis-Spirakis sampling in pure Spark SQL.

Each source gets a word budget, which is first filled with as many full epochs as fit. For the
remainder, every document is assigned the key ``-ln(u) / quality``. Selecting documents by ascending
key is weighted sampling without replacement, and a prefix sum of their sizes gives the cutoff.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from rooftally.llm.frames import (
    deduplicate_by_key,
    stored,
    with_exclusive_prefix_sum,
    wrap_in_struct,
)
from rooftally.llm.words import WORD_PATTERN
from rooftally.operators.joins import broadcast_if_few, join_null_safe

# Sampling weight for documents whose quality is null, NaN or non-positive, so they are drawn last.
_MIN_QUALITY = 1e-12


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def prose_quality(text: Column) -> Column:
    """Score ``text`` as 1 for plain prose, falling towards 0 as markup and symbol density grows."""
    symbol_count = regexp_count(text, lit(r"[!#$%&*<>{|}]+"))
    return 1 / (1 + 100 * try_divide(symbol_count, octet_length(text)))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document the mix contains.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence that is cycled over the sources in code-point order. The total budget is
    ``budget_share`` times the corpus size, allocated to sources by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources by
    weight. ``size`` defaults to ``word_count`` and ``quality`` to ``prose_quality`` of the text.

    Returns ``doc_id, size, source_size, target, taken, copies, source``, where ``taken`` is
    ``size * copies``. Documents are never split, so a source misses its target by at most half a
    document. The random draw depends only on ``seed`` and ``doc_id``, so results are deterministic
    regardless of partitioning. Ties are broken by the smaller ``doc_id``.

    A null source is treated as a separate source and sorts last. A null or empty text has size 0
    and is included once per full epoch; a source without words contributes nothing. Text length is
    unlimited. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``
    (see ``deduplicate_by_key``). Empty input gives empty output. Other columns are not read,
    regardless of their names.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs <= 0
    ):
        raise ValueError(
            "Give weights and a budget of 0 or more, and a positive number of epochs"
        )
    size = word_count(col("text")) if size is None else size
    quality = prose_quality(col("text")) if quality is None else quality
    doc_sizes = deduplicate_by_key(docs).select(
        "doc_id",
        col("source").cast("string"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        _sampling_key(quality, seed).alias("key"),
    )
    doc_sizes = stored(doc_sizes, "document-sizes")
    sources = _with_target_sizes(
        _compute_source_weights(doc_sizes, weights), budget_share, max_epochs
    )
    cumulative_sizes = with_exclusive_prefix_sum(
        join_null_safe(doc_sizes, broadcast_if_few(sources), ["source"]),
        col("size"),
        "size_before",
        group=["source_no"],
        order=["key", "doc_id"],
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_budget = col("target") - full_epochs * col("source_size")
    is_sampled = col("size_before") + col("size") / 2 < remaining_budget
    copies = full_epochs + (is_sampled & (col("size") > 0)).cast("long")
    return cumulative_sizes.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * copies).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as often as ``plan_mix`` specified, keeping all columns."""
    copy_counts = plan.select("doc_id", "copies").filter("copies > 0")
    return (
        wrap_in_struct(deduplicate_by_key(docs))
        .join(copy_counts, "doc_id")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return an exponential variate with rate ``quality``, hash-based so task retries agree."""
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("long")), 12
    )
    rate = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    return -ln((random_bits + 0.5) / 2.0**52) / rate


def _compute_source_weights(
    doc_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Return ``source, source_no, source_size, weight``, numbered by code point with nulls last."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered_sources = with_exclusive_prefix_sum(
        source_sizes.withColumn("unnamed", col("source").isNull()),
        lit(1),
        "source_no",
        order=["unnamed", "source"],
    )
    if isinstance(weights, Mapping):
        weight = coalesce(
            *(
                when(col("source").eqNullSafe(name), float(w))
                for name, w in weights.items()
            ),
            lit(0.0),
        )
    else:
        weight_idx = (col("source_no") % len(weights)).cast("int")
        weight = get(lit([float(w) for w in weights]), weight_idx)
    return stored(
        numbered_sources.withColumn("weight", weight).drop("unnamed"), "source-weights"
    )


def _with_target_sizes(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target = min(cap, weight * scale)``, solving for the scale that uses the full budget.

    Uses water-filling: each iteration fixes the sources that have reached their cap and
    redistributes the remaining budget. Only aggregates are collected to the driver, so the number
    of sources is unlimited.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale)).drop(
                "weight"
            )
        scale = next_scale
