"""Exact binary classification metrics, returned as DataFrames.

The input is a scored table with the label and a 0/1 ``prediction`` or a success ``probability``.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgecast.execution import materialize
from pledgecast.functions.numbers import total
from pledgecast.operators.profiling import value_counts
from pledgecast.schema import FAILED, LABEL, SUCCEEDED

# The (label, prediction) pair for each confusion matrix cell.
_CONFUSION_CELLS = {
    "tp": (SUCCEEDED, SUCCEEDED),
    "fp": (FAILED, SUCCEEDED),
    "fn": (SUCCEEDED, FAILED),
    "tn": (FAILED, FAILED),
}
_SCORE_RANGES_PER_CORE = 4


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per label and prediction. Cells with no rows are omitted."""
    return value_counts(scored, [*by, LABEL, "prediction"])


def accuracy(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a confusion matrix into one row per group with counts, accuracy and error rate."""
    cell_counts = [
        total(
            F.expr(f"if({LABEL} = {label} and prediction = {pred}, n_rows, 0)")
        ).alias(name)
        for name, (label, pred) in _CONFUSION_CELLS.items()
    ]
    return (
        matrix.groupBy(*by)
        .agg(*cell_counts)
        .selectExpr(
            *by,
            "tp + fp + fn + tn as n_rows",
            "tp + fn as n_positive",
            *_CONFUSION_CELLS,
            "tp + tn as n_correct",
        )
        .withColumn("accuracy", F.try_divide("n_correct", "n_rows"))
        .withColumn("error_rate", 1 - F.col("accuracy"))
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute confusion counts, accuracy, precision and recall at each threshold from 1% to 99%.

    Each row is counted once, in the bucket of the highest threshold it exceeds. The metrics are
    derived from cumulative sums over those 100 buckets.
    """
    probability = F.col("probability")
    rounded_pct = F.rint(probability * 100).cast("int")
    threshold_pct = rounded_pct - (probability <= rounded_pct / 100).cast("int")
    histogram = _histogram(scored, threshold_pct, "threshold_pct", range(1, 100))

    desc_window = Window.orderBy(F.desc("threshold_pct"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = histogram.select(
        "threshold_pct",
        F.sum("n_rows").over(full_window).alias("n_rows"),
        F.sum("n_succeeded").over(full_window).alias("n_positive"),
        F.sum("n_succeeded").over(desc_window).alias("tp"),
        F.sum(F.col("n_rows") - F.col("n_succeeded")).over(desc_window).alias("fp"),
    )
    return (
        counts.where("threshold_pct between 1 and 99")
        .selectExpr("*", "n_positive - tp as fn", "n_rows - n_positive - fp as tn")
        .selectExpr(
            "*",
            "try_divide(tp + tn, n_rows) as accuracy",
            "try_divide(tp, tp + fp) as precision_rate",
            "try_divide(tp, n_positive) as recall_rate",
        )
    )


def calibration_table(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed success rates in ``n_bins`` equal-width probability bins."""
    bin_no = F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return _histogram(scored, bin_no, "bin_no", range(n_bins)).selectExpr(
        "bin_no",
        "sum(n_rows) over () as n_scored",
        "n_rows",
        "n_succeeded",
        "try_divide(sum_probability, n_rows) as mean_probability",
        "try_divide(n_succeeded, n_rows) as success_rate",
    )


def compute_auc_and_brier(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, with ties counted as 0.5, and the Brier score.

    AUC requires the number of negatives ranked below each score. The distinct scores are split
    into quantile ranges that are aggregated in parallel. A second cumulative sum over the range
    totals then adds the pairs that span two ranges.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts = materialize(
        scored.groupBy(*by, "probability").agg(
            F.sum(LABEL).alias("positives"),
            F.count_if(F.col(LABEL) == FAILED).alias("negatives"),
        )
    )
    probability = F.col("probability")
    range_window = Window.partitionBy(*by, "range_no").orderBy("probability")
    range_totals = (
        _with_score_ranges(score_counts)
        .withColumn("outscored", F.sum(negatives).over(range_window) - negatives / 2)
        .groupBy(*by, "range_no")
        .agg(
            F.sum(positives * F.col("outscored")).alias("wins"),
            F.sum(
                positives * (1 - probability) ** 2 + negatives * probability**2
            ).alias("loss"),
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
        )
    )
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(*by).orderBy("range_no")) - negatives
    )
    n_rows = total(positives + negatives)
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        range_totals.withColumn(
            "wins", F.col("wins") + positives * negatives_below.cast("double")
        )
        .groupBy(*by)
        .agg(
            n_rows.alias("n_rows"),
            total(positives).alias("n_positive"),
            F.try_divide(F.sum("wins"), n_pairs).alias("auc"),
            F.try_divide(F.sum("loss"), n_rows).alias("brier"),
        )
    )


def _histogram(
    scored: DataFrame, bucket: Column, name: str, bucket_ids: range
) -> DataFrame:
    """Aggregate rows, successes and probability per bucket. Empty ``bucket_ids`` count as 0."""
    placeholders = scored.sparkSession.range(
        bucket_ids.start, bucket_ids.stop, numPartitions=1
    )
    bucketed = scored.select(bucket.alias(name), LABEL, "probability").unionByName(
        placeholders.select(F.col("id").cast("int").alias(name)),
        allowMissingColumns=True,
    )
    return bucketed.groupBy(name).agg(
        F.count(LABEL).alias("n_rows"),
        total(LABEL).alias("n_succeeded"),
        F.sum("probability").alias("sum_probability"),
    )


def _with_score_ranges(scores: DataFrame) -> DataFrame:
    n_ranges = (
        _SCORE_RANGES_PER_CORE * scores.sparkSession.sparkContext.defaultParallelism
    )
    quantile_levels = [i / n_ranges for i in range(1, n_ranges)]
    edges = scores.approxQuantile("probability", quantile_levels, 0.25 / n_ranges) or [
        0.5
    ]
    splits = [-math.inf, *sorted(set(edges)), math.inf]
    return Bucketizer(
        splits=splits, inputCol="probability", outputCol="range_no"
    ).transform(scores)
