"""Top-k, row numbering and running totals that avoid sorting a large group in a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small, materialize

# Up to this k, Spark applies the per-group limit map-side, before the shuffle.
_MAP_SIDE_TOP_K = 1_000
MAX_ROWS_PER_SORT = 1_000_000
ROWS_PER_RANGE = 200_000


def frequency_order(count_column: str, *values: str) -> list[Column]:
    """Return a total ordering by descending count, with ties broken by value (nulls last)."""
    return [F.desc(count_column), *[F.asc_nulls_last(value) for value in values]]


def top_rows(table: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order``, with a 1-based rank in ``place``."""
    rank = F.row_number().over(Window.orderBy(*order))
    return table.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def top_rows_per_group(
    table: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``place``."""
    if k <= _MAP_SIDE_TOP_K:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        top_k = table.withColumn("place", rank).where(F.col("place") <= k)
    else:
        numbered = number_rows(materialize(table), by, order, "place", limit=k)
        top_k = numbered.withColumn("place", F.col("place") + 1)
    return top_k.select(
        *by, "place", *[name for name in table.columns if name not in by]
    )


def number_rows(
    table: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    name: str,
    limit: int | None = None,
    max_rows_per_sort: int = MAX_ROWS_PER_SORT,
    frequency: str | None = None,
) -> DataFrame:
    """Add a 0-based row number per group in ``order``, keeping the first ``limit`` rows if given.

    The table is counted first, so it should be materialized. Small tables use a plain window and
    large tables are range partitioned. If ``order`` starts with a descending count, pass that
    column as ``frequency`` to prune rows beyond ``limit`` from a large table before sorting.
    """
    is_large = table.count() > max_rows_per_sort
    if is_large and frequency and limit is not None:
        table = _filter_top_k_candidates(table, by, frequency, limit)
        is_large = table.count() > max_rows_per_sort
    if is_large:
        ranked = with_running_totals(table, by, order, {name: F.lit(1)})
        limited = ranked if limit is None else ranked.where(F.col(name) <= limit)
        return limited.withColumn(name, (F.col(name) - 1).cast("int"))
    row_index = F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1
    numbered = table.withColumn(name, row_index)
    return numbered if limit is None else numbered.where(F.col(name) < limit)


def _filter_top_k_candidates(
    table: DataFrame, by: Sequence[str], frequency: str, limit: int
) -> DataFrame:
    """Keep the top ``limit`` rows of each group by ``frequency``, including ties.

    The window has one row per distinct frequency: fewer than sqrt(2n) rows for n occurrences.
    """
    desc_window = Window.partitionBy(*by).orderBy(F.desc(frequency))
    top_counts = materialize(
        table.groupBy(*by, frequency)
        .agg(F.count("*").alias("_n"))
        .withColumn("_n_ahead", F.sum("_n").over(desc_window) - F.col("_n"))
        .where(F.col("_n_ahead") < limit)
        .select(*by, frequency)
    )
    join_condition = [
        table[key].eqNullSafe(top_counts[key]) for key in top_counts.columns
    ]
    return table.join(broadcast_if_small(top_counts), join_condition, "left_semi")


def with_running_totals(
    table: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sum_columns: Mapping[str, Column | str],
) -> DataFrame:
    """Add an inclusive running total per group for each entry of ``sum_columns``, named by its key.

    The rows are range partitioned, summed within each range and offset by the totals of preceding
    ranges. Range bounds are sampled, so the partitioned data is materialized: both consumers below
    and any retried task must see the same ranges. The table is counted first so that a larger
    input gets more partitions rather than larger ones.
    """
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    n_ranges = math.ceil(table.count() / ROWS_PER_RANGE)
    # By default, Spark sizes partitions by compressed bytes, which far underestimates sort memory.
    partition_args = [max(n_ranges, parallelism)] if n_ranges > 1 else []
    range_id = F.struct(F.spark_partition_id().alias("_range_no"), *by)
    ranged = materialize(
        table.repartitionByRange(*partition_args, *by, *order).withColumn(
            "_range", range_id
        )
    )

    group_window = Window.partitionBy(*[f"_range.{key}" for key in by]).orderBy(
        "_range._range_no"
    )
    sums = ranged.groupBy("_range").agg(
        *[F.sum(col).alias(name) for name, col in sum_columns.items()]
    )
    offset_exprs = [
        (F.sum(name).over(group_window) - F.col(name)).alias(f"_{name}")
        for name in sum_columns
    ]

    range_window = Window.partitionBy("_range").orderBy(*order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [
        (F.col(f"_{name}") + F.sum(col).over(running_window)).alias(name)
        for name, col in sum_columns.items()
    ]
    offsets = broadcast_if_small(sums.select("_range", *offset_exprs))
    repartitioned = ranged.repartition(*partition_args, "_range")
    return repartitioned.join(offsets, "_range").select(*table.columns, *totals)
