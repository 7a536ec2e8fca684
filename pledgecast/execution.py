"""Spark execution helpers for caching, lineage truncation, partitioning and safe broadcasts."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from pledgecast.sources.files import write_parquet
from pledgecast.sources.scratch import create_scratch_folder, short_lived_folder

Result = TypeVar("Result")

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
MIN_ROWS_PER_TASK = 25_000
MIN_COLOCATED_BYTES = 16 * 1024 * 1024
MAX_LARGE_GROUPS = 10_000
_BYTES_PER_FIELD = 16
# Tasks on colocated groups aggregate and sort at once, so they get less data than scan tasks.
_TASKS_PER_SPLIT = 8
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` for the duration of the block. Lost partitions are recomputed."""
    if table.is_cached:
        yield table
        return
    table.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield table
    finally:
        table.unpersist()


def materialize(table: DataFrame) -> DataFrame:
    """Write ``table`` to shared storage and read it back, so it survives executor loss."""
    return write_parquet(table, f"{create_scratch_folder(table.sparkSession)}/rows")


@contextmanager
def staged(table: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, for a large table that is only needed within the block."""
    with short_lived_folder(table.sparkSession) as temp_dir:
        yield write_parquet(table, f"{temp_dir}/rows")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in the block as soon as it completes.

    Spark otherwise keeps them until garbage collection, so one large shuffle can still fill the
    executors' disks while the next is written. The previous session setting is restored on exit.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``table`` if its estimated size is at most ``max_bytes``.

    Larger tables are returned unchanged, so the join shuffles and adaptive execution splits skewed
    partitions. Estimating the size costs an extra scan, so ``materialize`` expensive inputs first.
    Tables with nested columns are not measured and never get the hint.
    """
    fields = table.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        return table
    size_exprs = [
        F.sum(F.octet_length(field.name))
        for field in fields
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    n_rows, *column_sizes = table.agg(F.count("*"), *size_exprs).collect()[0]
    estimated_bytes = n_rows * len(fields) * _BYTES_PER_FIELD + sum(
        filter(None, column_sizes)
    )
    return F.broadcast(table) if estimated_bytes <= max_bytes else table


def repartition_for_cores(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan across all cores before expensive per-row work.

    Shuffles only if at least half the cores would be idle, so large tables are never shuffled.
    Single-split tables are also left unchanged. With few splits, only non-empty partitions are
    counted, because a row group cannot be divided and may leave adjacent splits empty.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_nonempty = n_splits = df.rdd.getNumPartitions()
    if n_cores / 2 < n_splits <= 4 * n_cores:
        n_nonempty = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(n_cores) if n_splits > 1 and n_nonempty <= n_cores / 2 else df


def coalesce_small_partitions(materialized_df: DataFrame) -> DataFrame:
    """Coalesce small partitions to reduce task overhead before many short passes."""
    return materialized_df.coalesce(
        max(1, math.ceil(materialized_df.count() / MIN_ROWS_PER_TASK))
    )


def colocate_small_groups(
    df: DataFrame, by: Sequence[str], n_bytes: Column
) -> list[DataFrame]:
    """Split ``df`` into small and large groups, and repartition the small groups on ``by``.

    Aggregations and windows on ``by`` then need no further shuffle for the small groups. Groups
    whose ``n_bytes`` exceed a quarter of a partition go into a second, unshuffled DataFrame. ``df``
    is scanned once for sizing and once per output, so it should be cheap to read. Returns ``[df]``
    if it is too small to benefit or has more than ``MAX_LARGE_GROUPS`` large groups.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if not by or estimated_bytes < MIN_COLOCATED_BYTES:
        return [df]
    spark, key_hash = df.sparkSession, F.xxhash64(*by)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    with staged(
        df.groupBy(key_hash.alias("group")).agg(F.sum(n_bytes).alias("n_bytes"))
    ) as sizes_df:
        total_bytes = sizes_df.agg(F.sum("n_bytes")).first()[0] or 0
        n_splits = max(
            math.ceil(total_bytes / split_bytes), spark.sparkContext.defaultParallelism
        )
        n_partitions = _TASKS_PER_SPLIT * n_splits
        large_groups_df = sizes_df.where(
            F.col("n_bytes") > total_bytes / n_partitions / 4
        )
        large_group_hashes = [
            row.group for row in large_groups_df.take(MAX_LARGE_GROUPS + 1)
        ]
    if len(large_group_hashes) > MAX_LARGE_GROUPS:
        return [df]
    is_large = key_hash.isin(large_group_hashes)
    return [df.where(~is_large).repartition(n_partitions, *by), df.where(is_large)]


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Result], *arguments
) -> Callable[[], Result]:
    """Return a getter for tasks that lazily computes ``build(*arguments)`` and caches it per worker.

    The ``arguments`` are broadcast, so they must be plain data of bounded size. A Python worker
    keeps the cached result until it runs a task that does not reference the broadcast.
    """
    broadcast_cache = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build():
        cache = broadcast_cache.value
        if "result" not in cache:
            cache["result"] = build(*cache["arguments"])
        return cache["result"]

    return get_or_build


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], width: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=width) as pool:
        return list(pool.map(lambda action: action(), wrapped_actions))
