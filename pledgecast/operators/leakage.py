"""Target leakage detection based on how well each column alone separates the two classes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import materialize
from pledgecast.operators.ranking import with_running_totals
from pledgecast.schema import LABEL
from pledgecast.sources.records import from_records


def screen_for_leakage(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each numeric column's exact AUC and Kolmogorov-Smirnov statistic for the 0/1 label.

    Null values are ignored. ``max_gap`` is the largest difference between the two classes'
    empirical CDFs, and ``best_cut`` is the smallest value at which it occurs. All three metrics
    are null if either class is absent. Gaps are compared as integers, and no column is sorted in
    a single task.
    """
    counts = materialize(
        labelled.unpivot([LABEL], list(columns), "column_name", "value")
        .where(F.isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            F.sum(LABEL).alias("positives"), F.sum(1 - F.col(LABEL)).alias("negatives")
        )
    )
    # Small enough to broadcast: one row per screened column.
    class_counts = F.broadcast(
        counts.groupBy("column_name").agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
        )
    )
    sum_columns = {"positives_up_to": "positives", "negatives_up_to": "negatives"}
    negatives_below = F.col("negatives_up_to") - F.col("negatives") / 2
    gap = F.abs(
        _multiply_as_decimal("positives_up_to", "n_negative")
        - _multiply_as_decimal("negatives_up_to", "n_positive")
    )
    cut_sort_key = F.struct(gap, -F.col("value").cast("double"))
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    metrics = (
        with_running_totals(counts, ["column_name"], ["value"], sum_columns)
        .join(class_counts, "column_name")
        .groupBy("column_name", "n_positive", "n_negative")
        .agg(
            F.try_divide(F.sum(F.col("positives") * negatives_below), n_pairs).alias(
                "auc"
            ),
            F.try_divide(F.max(gap), n_pairs).alias("max_gap"),
            F.when(n_pairs > 0, F.max_by("value", cut_sort_key)).alias("best_cut"),
        )
        .withColumn("n_values", F.col("n_positive") + F.col("n_negative"))
    )
    column_records = [{"column_name": name} for name in columns]
    return (
        from_records(labelled.sparkSession, column_records, "column_name string")
        .join(metrics, "column_name", "left")
        .fillna(0, ["n_values", "n_positive"])
        .select("column_name", "n_values", "n_positive", "auc", "max_gap", "best_cut")
    )


def _multiply_as_decimal(left: str, right: str) -> Column:
    return F.col(left).cast("decimal(18)") * F.col(right).cast("decimal(18)")
