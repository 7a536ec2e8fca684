"""Parquet tables sorted by key to support lookups without a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small

MAX_PUSHED_KEYS = 1_000


def write_sorted(rows: DataFrame, key: str, path: str) -> None:
    """Write Parquet files range-partitioned and sorted by ``key``."""
    rows.repartitionByRange(key).sortWithinPartitions(key).write.parquet(path)


def filter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a sorted table whose integer ``key`` appears in ``lookup_df``.

    Small key sets are pushed down as an IN list and larger ones as a range predicate, so the scan
    skips row groups and pages that cannot match. ``df`` is not shuffled as long as the keys are
    small enough to broadcast. ``lookup_df`` may be evaluated more than once.
    """
    keys = lookup_df.select(key).where(F.isnotnull(key))
    values = [value for [value] in keys.limit(MAX_PUSHED_KEYS + 1).collect()]
    if len(values) <= MAX_PUSHED_KEYS:
        return df.where(
            f"`{key}` IN ({', '.join(f'{value:d}L' for value in values) or 'NULL'})"
        )
    in_range = F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())
    return df.where(in_range).join(broadcast_if_small(keys), key, "left_semi")
