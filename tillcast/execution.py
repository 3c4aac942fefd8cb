"""Spark execution helpers for size estimation, concurrent jobs, caching and Arrow tasks."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import tillcast

Item = TypeVar("Item")
Result = TypeVar("Result")

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# With any other byte limit, Spark recomputes the batch size after each row, which dominates the
# cost of transferring narrow rows. The per-batch row limit still applies.
UNKNOWN_SIZE = 2**31 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, it is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the size estimates of the query plan's leaves, so joins do not inflate the result."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = 6,
) -> list[Result]:
    """Run ``job`` on each item, ``limit`` at a time, so straggler tasks overlap with the next job.

    Raises the first failure and cancels any jobs that have not started by then.
    """
    pool = ThreadPoolExecutor(limit)
    try:
        # Wrap each job separately so it gets its own copy of the job group and local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def arrow_batch_bytes(spark: SparkSession, limit: int) -> Iterator[None]:
    """Limit the Arrow batch size in bytes for jobs that this thread starts within the block.

    The session config is not modified, and a limit set there takes precedence.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(ARROW_BATCH_BYTES)
    sc.setLocalProperty(ARROW_BATCH_BYTES, str(limit))
    try:
        yield
    finally:
        sc.setLocalProperty(ARROW_BATCH_BYTES, previous_limit)


def make_task_function(function: Callable, **kwargs: Any) -> Callable:
    """Bind ``kwargs`` to ``function`` for use with ``mapInArrow`` or ``applyInArrow``.

    This package's code is pickled by value, so it does not need to be installed on executors.
    """
    cloudpickle.register_pickle_by_value(tillcast)
    bound_fn = partial(function, **kwargs)
    return lambda data: bound_fn(data)
