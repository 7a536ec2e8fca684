"""Detect feature drift between the training data and the campaigns being scored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import materialize
from pledgecast.operators.reshaping import explode_named_rows
from pledgecast.schema import CATEGORY_FEATURES, NUMERIC_FEATURES


def feature_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORY_FEATURES,
) -> DataFrame:
    """Compute each feature's total variation distance between the baseline and current data.

    The distance is 0 for identical distributions and 1 for disjoint ones. Categorical features are
    compared by value. Numeric features are binned into log2 buckets, which need no fitting and are
    therefore consistent across runs.
    """
    buckets = {name: {"band": _log2_bucket(F.col(name))} for name in numeric_cols}
    buckets |= {name: {"band": F.col(name)} for name in categorical_cols}
    unpivot_expr = explode_named_rows("feature", buckets)
    is_baseline = F.col("is_past")
    counts_df = materialize(
        baseline_df.select(unpivot_expr, F.lit(True).alias("is_past"))
        .union(current_df.select(unpivot_expr, F.lit(False)))
        .groupBy("feature", "band")
        .agg(
            F.count_if(is_baseline).alias("before"),
            F.count_if(~is_baseline).alias("now"),
        )
    )
    baseline_share, current_share = (
        F.try_divide(count_col, counts_df.agg(F.sum(count_col) / len(buckets)).scalar())
        for count_col in ("before", "now")
    )
    return (
        counts_df.withColumn("gap", F.abs(current_share - baseline_share))
        .groupBy("feature")
        .agg(
            F.sum("before").alias("n_past"),
            F.sum("now").alias("n_present"),
            F.sum(F.expr("if(before = 0, now, 0)")).alias("n_unprecedented"),
            (F.sum("gap") / 2).alias("drift"),
        )
    )


def _log2_bucket(value: Column) -> Column:
    """Bucket a number by the sign and bit length of its integer part."""
    int_part = value.cast("bigint")
    return (F.signum(int_part).cast("int") * F.length(F.bin(F.abs(int_part)))).cast(
        "string"
    )
