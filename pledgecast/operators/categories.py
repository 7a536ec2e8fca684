"""String indexing and one-hot encoding for categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small, materialize
from pledgecast.operators.profiling import value_counts
from pledgecast.operators.ranking import frequency_order, number_rows
from pledgecast.schema import CATEGORY_FEATURES


def category_counts(
    df: DataFrame, columns: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Count rows per non-null ``category`` for each of ``columns`` in a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "category")
    return value_counts(
        unpivoted_df.where(F.isnotnull("category")), ["column_name", "category"]
    )


def index_categories(
    df: DataFrame, columns: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Index each column's values from 0 by descending frequency, breaking ties by value."""
    counts_df = materialize(category_counts(df, columns))
    order = frequency_order("n_rows", "category")
    index_df = number_rows(counts_df, ["column_name"], order, "category_index")
    return index_df.select("column_name", "category", "category_index", "n_rows")


def encode_categories(
    df: DataFrame, index_df: DataFrame, prefixes: Mapping[str, str]
) -> DataFrame:
    """Add ``<prefix>_indexed`` and ``<prefix>_onehot`` for each input column in ``prefixes``.

    With K known categories, an unseen value gets index K and an all-zero encoding. The one-hot
    encoding is a K-digit string, for readability and for tools that have no vector type.
    """
    cardinalities = dict(index_df.groupBy("column_name").count().collect())
    for column, prefix in prefixes.items():
        cardinality = cardinalities.get(column, 0)
        index_col = f"{prefix}_indexed"
        lookup_df = index_df.where(F.col("column_name") == column).select(
            F.col("category").alias(column), F.col("category_index").alias(index_col)
        )
        df = (
            df.join(broadcast_if_small(lookup_df), column, "left")
            .fillna(cardinality, [index_col])
            .withColumn(
                f"{prefix}_onehot", _one_hot_string(F.col(index_col), cardinality)
            )
        )
    return df


def find_unseen_categories(
    df: DataFrame, known_df: DataFrame, columns: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Return the values of ``columns`` that are missing from ``known_df``, with row counts."""
    return category_counts(df, columns).join(
        known_df, ["column_name", "category"], "left_anti"
    )


def _one_hot_string(index: Column, size: int) -> Column:
    prefix = F.concat(F.repeat(F.lit("0"), index), F.lit("1"))
    return F.rpad(prefix, size, "0")
