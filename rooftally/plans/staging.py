"""Split rows in the common layout into one sorted display table per indicator."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rooftally.indicators.spec import Indicator, belongs_to_indicators
from rooftally.plans.ordering import in_dashboard_order, sort_keys
from rooftally.schemas import COMMON_LAYOUT
from rooftally.workspace import scratch_checkpoint, scratch_folder

Result = TypeVar("Result")


def to_display_table(rows: DataFrame, indicator: Indicator) -> DataFrame:
    """Select one indicator's rows and rename the common layout columns to its display headers."""
    columns = [f"{name} AS `{header}`" for name, header in indicator.headers.items()]
    return rows.filter(belongs_to_indicators([indicator])).selectExpr(*columns)


def to_sorted_display_table(rows: DataFrame, indicator: Indicator) -> DataFrame:
    """Return the result of ``to_display_table`` in dashboard order."""
    return to_display_table(rows.orderBy(*sort_keys(indicator)), indicator)


def materialize_sorted(
    rows: DataFrame, indicators: Sequence[Indicator], tasks: int | None = None
) -> AbstractContextManager[DataFrame]:
    """Provide the rows of ``indicators``, sorted by indicator and then in dashboard order.

    With multiple indicators, the result is checkpointed until the context exits, so that neither
    another write nor a lost executor makes Spark recompute and sort it again.
    """
    if len(indicators) == 1:
        return nullcontext(rows.orderBy(*sort_keys(indicators[0])))
    ordered = in_dashboard_order(
        rows.filter(belongs_to_indicators(indicators)), indicators, tasks=tasks
    )
    return scratch_checkpoint(ordered.selectExpr(*COMMON_LAYOUT))


@contextmanager
def written_side_by_side(
    ordered: DataFrame,
    indicators: Sequence[Indicator],
    write: Callable[[Indicator, DataFrame], Result],
) -> Iterator[list[Future[Result]]]:
    """Write each indicator's display table concurrently from presorted rows and yield the futures.

    The sorted partitions are cached, and each table filters them in order without a shuffle; the
    cache's statistics let it skip the batches of other indicators. On exit, the context waits for
    all writes to finish, even if one fails.
    """

    def write_indicator(indicator: Indicator) -> Result:
        return write(indicator, to_display_table(ordered, indicator))

    cache_context = _cached(ordered) if len(indicators) > 1 else nullcontext()
    with cache_context, side_by_side(
        ordered.sparkSession, indicators, write_indicator
    ) as futures:
        yield futures


@contextmanager
def side_by_side(
    spark: SparkSession,
    indicators: Sequence[Indicator],
    job: Callable[[Indicator], Result],
) -> Iterator[list[Future[Result]]]:
    """Run ``job`` concurrently per indicator. On exit, wait for all jobs, even if one fails."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(indicators)) as pool:
        yield [pool.submit(with_session(job), indicator) for indicator in indicators]


@contextmanager
def filed_by_indicator(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` once as temporary Parquet, partitioned by indicator for partition pruning."""
    with scratch_folder(rows.sparkSession, "by-indicator") as staging_dir:
        rows.write.partitionBy("indicator").parquet(staging_dir)
        yield rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    try:
        # Populate the cache eagerly, or concurrent writes would each compute uncached partitions.
        rows.persist().count()
        yield
    finally:
        rows.unpersist()
