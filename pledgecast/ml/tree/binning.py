"""Compute candidate split thresholds (cuts) from the full dataset rather than a sample."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small, materialize
from pledgecast.functions.vectors import vector_entries
from pledgecast.ml.tree.histograms import Cuts
from pledgecast.operators.ranking import with_running_totals

# Features with more distinct values than this are pre-aggregated into ranges across many tasks.
# This does not affect the resulting cuts.
MAX_VALUES_PER_SORT = 100_000

# Cuts are broadcast, so fitting fails above this limit. A full vocabulary yields about 300,000.
MAX_CUTS = 8_000_000


def find_cuts(
    vectors: DataFrame, n_rows: int, n_features: int, bin_counts: Sequence[int]
) -> Cuts:
    """For each of ``bin_counts``, find cuts that divide every feature into at most that many bins.

    Low-cardinality features get a cut between every pair of adjacent values. Other features are cut
    at the gaps nearest to their quantiles. Each threshold is the midpoint of its gap.
    """
    window = Window.partitionBy("feature_index").orderBy("lowest")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = F.col("n")
    cumulative_count = F.sum("n").over(window)
    lower = F.col("highest")
    upper = F.lead("lowest").over(window)
    midpoint = lower / 2 + upper / 2
    gaps = _build_value_ranges(vectors, n_rows, n_features, bin_counts).select(
        "feature_index",
        F.when(midpoint >= upper, lower).otherwise(midpoint).alias("threshold"),
        F.sum("n_values").over(unbounded_window).alias("n_values"),
        ((cumulative_count - n / 2) / n_rows).alias("share_below"),
        ((cumulative_count + F.lead("n").over(window) / 2) / n_rows).alias(
            "share_above"
        ),
    )
    cut_flags = [
        _is_cut(n_bins).alias(f"tree_{i}") for i, n_bins in enumerate(bin_counts)
    ]
    flagged = gaps.where(F.isnotnull("threshold")).select(
        "feature_index", "threshold", *cut_flags
    )
    table = (
        flagged.where(" or ".join(flagged.columns[2:])).limit(MAX_CUTS + 1).toArrow()
    )
    if len(table) > MAX_CUTS:
        raise ValueError(
            f"the features have over {MAX_CUTS} cuts; use fewer features or bins"
        )

    sorted_cuts = table.sort_by(
        [("feature_index", "ascending"), ("threshold", "ascending")]
    )
    feature, threshold, *allowed_masks = [
        column.to_numpy() for column in sorted_cuts.columns
    ]
    nearest_cuts = [
        _nearest_allowed_cuts(feature, threshold, mask) for mask in allowed_masks
    ]
    return Cuts(feature, threshold, np.array(nearest_cuts, np.int32))


def _build_value_ranges(
    vectors: DataFrame, n_rows: int, n_features: int, bin_counts: Sequence[int]
) -> DataFrame:
    """Group each feature's values, including implicit zeros, into ranges that contain no cut."""
    spark = vectors.sparkSession
    counts = (
        vectors.select(F.inline(vector_entries("features")))
        .where(F.col("feature_value") != 0)
        .groupBy("feature_index", "feature_value")
        .agg(F.count("*").alias("n"))
    )
    if n_rows > MAX_VALUES_PER_SORT:
        ranges = _merge_value_ranges(materialize(counts), n_rows, bin_counts)
    else:
        ranges = _single_value_ranges(counts)
    zeros = (
        spark.range(n_features)
        .selectExpr("int(id)", "0D", "null")
        .toDF(*counts.columns)
    )
    n_zeros = n_rows - F.sum("n").over(Window.partitionBy("feature_index"))
    # The data is small but the window functions are expensive, so prevent coalescing into one task.
    parallelism = spark.sparkContext.defaultParallelism
    by_feature = ranges.union(_single_value_ranges(zeros)).repartition(
        parallelism, "feature_index"
    )
    return by_feature.withColumn("n", F.coalesce("n", n_zeros)).where("n > 0")


def _single_value_ranges(counts: DataFrame) -> DataFrame:
    bounds = ("feature_value AS lowest", "feature_value AS highest")
    return counts.selectExpr("feature_index", "n", "1L AS n_values", *bounds)


def _merge_value_ranges(
    counts: DataFrame, n_rows: int, bin_counts: Sequence[int]
) -> DataFrame:
    """For high-cardinality features, merge the values between quantile boundaries into ranges."""
    high_cardinality = materialize(
        counts.groupBy("feature_index")
        .agg(F.count("*").alias("n_values"), (n_rows - F.sum("n")).alias("n_zeros"))
        .where(F.col("n_values") > max(MAX_VALUES_PER_SORT, *bin_counts))
    )
    zeros = high_cardinality.where("n_zeros > 0").select(
        "feature_index", F.lit(0.0), "n_zeros"
    )
    high_cardinality = broadcast_if_small(high_cardinality)
    values = counts.join(high_cardinality, "feature_index", "left_semi").union(zeros)

    def count_quantiles(n_below: Column) -> Column:
        return sum(F.floor(n_below / n_rows * n_bins) for n_bins in bin_counts)

    cumulative_count = F.col("n_up_to")
    quantiles = F.struct(
        count_quantiles(cumulative_count - F.col("n")),
        count_quantiles(cumulative_count),
    )
    merged_ranges = (
        with_running_totals(
            values, ["feature_index"], ["feature_value"], {"n_up_to": "n"}
        )
        .groupBy("feature_index", quantiles.alias("quantiles"))
        .agg(F.sum("n"), F.count("*"), F.min("feature_value"), F.max("feature_value"))
        .drop("quantiles")
    )
    return _single_value_ranges(
        counts.join(high_cardinality, "feature_index", "left_anti")
    ).union(merged_ranges)


def _is_cut(n_bins: int) -> Column:
    """Return whether a gap is a cut, i.e. a quantile falls between its two ranges' mid-ranks.

    Every gap is a cut if the feature has at most ``n_bins`` distinct values.
    """
    contains_quantile = (
        f"floor(share_above * {n_bins:d}) > floor(share_below * {n_bins:d})"
    )
    return F.expr(f"n_values <= {n_bins:d} or {contains_quantile}")


def _nearest_allowed_cuts(
    feature: np.ndarray, threshold: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Map each cut to itself if allowed, else to the nearest allowed cut towards zero, else -1."""
    indices = np.arange(len(feature))
    non_negative = threshold >= 0
    prev_allowed = np.maximum.accumulate(np.where(allowed, indices, 0))
    next_allowed = np.minimum.accumulate(
        np.where(allowed, indices, len(indices) - 1)[::-1]
    )[::-1]
    nearest = np.where(non_negative, prev_allowed, next_allowed)
    same_feature_and_sign = (feature[nearest] == feature) & (
        non_negative[nearest] == non_negative
    )
    return np.where(allowed[nearest] & same_feature_and_sign, nearest, -1)
