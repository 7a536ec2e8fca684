"""Skew-resistant joins, row numbering and sampling that avoid overloading a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, salting to spread hot keys across tasks.

    ``df`` is salted by its ``spread_by`` columns, and each lookup row is replicated only to the
    salts that occur for its key. ``df`` is read twice, so it should be materialized.
    """
    salted_df = _add_salt(df, spread_by)
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def salted_row_number(
    df: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Assign consecutive zero-based row numbers per non-null ``key``, using a salted window.

    The order is arbitrary but depends only on ``id_cols``, so it is deterministic across task
    retries. ``df`` is read twice, so it should be materialized.
    """
    salted_df = _add_salt(df, id_cols)
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("_salt")) - F.col(
        "count"
    )
    offsets = (
        salted_df.groupBy(key, "_salt")
        .count()
        .select(key, "_salt", offset.alias("_ahead"))
    )
    index_in_salt = (
        F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*id_cols)) - 1
    )
    row_number = (F.col("_ahead") + index_in_salt).alias(output_col)
    return salted_df.join(offsets, [key, "_salt"]).select(*df.columns, row_number)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return all rows if within ``limit``, else sample nearly that many by hashing ``key``."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(1, df.count())))
    return df.where(hash_bucket < limit).orderBy(hash_bucket, key).limit(limit)


def _add_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    n_salts = get_shuffle_partitions(df.sparkSession)
    return df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(n_salts)))
