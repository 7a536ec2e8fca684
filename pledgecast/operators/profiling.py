"""Exact data profiling. Each profile scans the table once, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.operators.ranking import frequency_order, top_rows, top_rows_per_group
from pledgecast.operators.reshaping import aggregate_to_rows

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DOUBLE_PATTERN = (
    r"\A *+(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN) *+\z"
)
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# Bit flags for the types a string can be parsed as, narrowest first.
_INT, _BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4, 8
_TYPE_NAMES = {_INT: "int", _BIGINT: "bigint", _DOUBLE: "double", _BOOLEAN: "boolean"}


def value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per combination of ``columns``, including nulls."""
    return table.groupBy(*columns).agg(F.count("*").alias("n_rows"))


def value_distribution(table: DataFrame, column: str) -> DataFrame:
    """Return the row count and fraction of all rows for each value of ``column``."""
    n_rows = table.agg(F.count("*")).scalar()
    return value_counts(table, [column]).withColumn(
        "row_share", F.col("n_rows") / n_rows
    )


def most_frequent(table: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent combinations of ``columns``."""
    return top_rows(
        value_counts(table, columns), frequency_order("n_rows", *columns), k
    )


def most_frequent_per_column(
    table: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` most frequent values in each of ``columns``, cast to strings."""
    counts = value_counts(
        _unpivot_columns(table, columns), ["column_name", "column_value"]
    )
    order = frequency_order("n_rows", "column_value")
    return top_rows_per_group(counts, ["column_name"], order, k)


def distinct_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``."""
    return table.select(*columns).distinct()


def preview(table: DataFrame, columns: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows ordered by ``columns``, independent of partitioning."""
    return top_rows(
        table.select(*columns), [F.asc_nulls_last(name) for name in columns], n
    )


def describe(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute null and non-null counts, mean, sample stddev, min and max of numeric ``columns``."""
    statistics = {
        name: {
            "n_missing": F.count_if(F.isnull(name)),
            "n_values": F.count(name),
            "mean_value": F.avg(name),
            "stddev_value": F.stddev_samp(name),
            "min_value": F.min(name),
            "max_value": F.max(name),
        }
        for name in columns
    }
    return aggregate_to_rows(table, "column_name", statistics, by)


def profile_completeness(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and exact distinct counts and maximum length for each of ``columns``."""
    counts = value_counts(
        _unpivot_columns(table, columns), ["column_name", "column_value"]
    )
    value = F.col("column_value")
    n_rows = F.col("n_rows")
    return (
        counts.unionByName(_zero_counts(table, columns), allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(F.isnull(value), n_rows).otherwise(0)).alias("n_null"),
            F.sum(F.when(F.trim(value) == "", n_rows).otherwise(0)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def infer_types(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, per group.

    The columns are unpivoted before the type checks. Checking them in wide format generates a
    method too large for the JVM to compile.
    """
    unpivoted = table.select(
        *by, F.posexplode(F.array(*columns)).alias("position", "value")
    )
    type_masks = unpivoted.select(
        *by,
        "position",
        F.lit(1).alias("n_rows"),
        _compatible_type_mask(F.col("value")).alias("types")
    )
    if not by:
        type_masks = type_masks.unionByName(
            _zero_counts(table, columns), allowMissingColumns=True
        )
    common_mask = F.bit_and("types")
    candidates = [
        F.when(common_mask.bitwiseAND(bit) > 0, name)
        for bit, name in _TYPE_NAMES.items()
    ]
    return (
        type_masks.groupBy(*by, "position")
        .agg(
            F.get(F.lit(list(columns)), "position").alias("column_name"),
            (F.col("position") + 1).alias("column_no"),
            F.coalesce(*candidates, F.lit("string")).alias("data_type"),
            F.sum("n_rows").alias("n_rows"),
            F.count("types").alias("n_filled"),
        )
        .drop("position")
    )


def table_profile(table: DataFrame) -> DataFrame:
    """Return the row count, column count and inferred types for a table of string columns."""
    columns = table.columns
    return (
        infer_types(table, columns)
        .drop("n_filled")
        .withColumn("n_columns", F.lit(len(columns)))
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types ``text`` can be parsed as, or null for null input."""
    as_bigint = text.try_cast("bigint")
    integer_mask = (
        F.when(as_bigint.between(-(2**31), 2**31 - 1), _INT | _BIGINT | _DOUBLE)
        .when(F.isnotnull(as_bigint), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    return (
        F.when(text.rlike(_INTEGER_PATTERN), integer_mask)
        .when(text.rlike(_DOUBLE_PATTERN), _DOUBLE)
        .when(text.rlike(_BOOLEAN_PATTERN), _BOOLEAN)
        .when(F.isnotnull(text), 0)
    )


def _unpivot_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    as_strings = table.select(*[F.col(name).cast("string") for name in columns])
    return as_strings.unpivot([], list(columns), "column_name", "column_value")


def _zero_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a zero-count row per column so that an empty table still produces a report."""
    names = F.posexplode(F.lit(list(columns))).alias("position", "column_name")
    return table.sparkSession.range(1, numPartitions=1).select(
        names, F.lit(0).alias("n_rows")
    )
