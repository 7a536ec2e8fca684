"""Two baseline classifiers that a trained model should outperform."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgecast.ml.logistic import SUCCESS_THRESHOLD
from pledgecast.operators.profiling import value_counts
from pledgecast.schema import LABEL

BASELINES = ("majority", "country_rate")


def baseline_confusion(
    split_df: DataFrame, threshold: float = SUCCESS_THRESHOLD
) -> DataFrame:
    """Compute each baseline's confusion matrix for each ``subset`` of a clean, split table.

    Both are fitted on the training rows. ``majority`` always predicts the majority class, and
    ``country_rate`` predicts success in countries whose success rate exceeds ``threshold``.
    Country is the only feature, so one table of counts is enough to fit and evaluate both. The
    window partitions hold at most four rows for ``country_rate`` and eight for ``majority``.
    """
    train_count = F.when(F.col("subset") == "train", F.col("n_rows"))

    def rate_exceeds(cutoff: float, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols)
        n_succeeded = F.sum(train_count * F.col(LABEL)).over(window)
        success_rate = F.try_divide(n_succeeded, F.sum(train_count).over(window))
        return F.when(success_rate > cutoff, 1).otherwise(0)

    n_rows = F.sum("n_rows").alias("n_rows")
    return (
        value_counts(split_df, ["country2", "subset", LABEL])
        .withColumn("country_rate", rate_exceeds(threshold, "country2"))
        .groupBy("subset", LABEL, "country_rate")
        .agg(n_rows)
        .withColumn("majority", rate_exceeds(0.5))
        .unpivot(["subset", LABEL, "n_rows"], BASELINES, "baseline", "prediction")
        .groupBy("baseline", "subset", LABEL, "prediction")
        .agg(n_rows)
    )
