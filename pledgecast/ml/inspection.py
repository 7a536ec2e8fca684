"""Inspect fitted features and models as DataFrames labelled with feature names."""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.functions.numbers import sigmoid
from pledgecast.ml.batches import SparseRows
from pledgecast.ml.features import FeatureModel
from pledgecast.operators.terms import with_token_counts
from pledgecast.schema import FEATURE_PREFIXES, TEXT
from pledgecast.sources.records import from_records

_EFFECT_NAMES = {
    "days_campaign": "days",
    "hours_prepa": "hours",
    "country2": "country",
    "currency2": "currency",
}


def feature_entries(
    features: FeatureModel, campaigns: DataFrame, keep: list[str]
) -> DataFrame:
    """Return feature values in long format, with one row per campaign and non-zero feature.

    No vectors are built. Each row's terms, numeric values and categories are exploded, then
    broadcast-joined to the feature metadata on feature name.
    """
    features.require_broadcastable()
    feature_metadata = features.describe(
        campaigns.sparkSession, scale=features.table["scale"]
    )

    def build_entry(source: str, value: Column | None, amount: Column) -> Column:
        prefix = F.lit(FEATURE_PREFIXES.get(source, source))
        name = (
            prefix
            if value is None
            else F.concat(prefix, F.lit(":"), value.cast("string"))
        )
        return F.struct(name.alias("feature"), amount.cast("double").alias("amount"))

    numeric_cols, category_cols = map(
        features.getOrDefault, ("numericCols", "categoryCols")
    )
    entries = F.concat(
        F.transform(
            "piece_counts",
            lambda token: build_entry(TEXT, token.term, token.occurrences),
        ),
        *[F.array(build_entry(name, None, F.col(name))) for name in numeric_cols],
        *[F.array(build_entry(name, F.col(name), F.lit(1))) for name in category_cols],
    )
    passthrough_cols = list(dict.fromkeys([*keep, *numeric_cols, *category_cols]))
    return (
        with_token_counts(campaigns, passthrough_cols, features.term_rule)
        .select(*keep, F.inline_outer(entries))
        .join(F.broadcast(feature_metadata), "feature")
        .withColumn("feature_value", F.col("amount") * F.col("scale"))
        .where(F.col("feature_value") != 0)
        .select(*keep, "feature_index", "feature", "feature_value")
        .withColumn("n_features", F.lit(features.n_features))
    )


def feature_statistics(features: FeatureModel, campaigns: DataFrame) -> DataFrame:
    """Compute each feature's mean, sample standard deviation, min and max, including zeros.

    Only non-zero entries are aggregated. Their statistics are then pooled with those of the
    implicit zeros, whose count, mean and variance are already known.
    """
    n_rows = campaigns.count()
    nonzero_stats = (
        feature_entries(features, campaigns, [])
        .groupBy("feature_index")
        .agg(
            F.count("*").alias("n_nonzero"),
            F.avg("feature_value").alias("mean"),
            F.var_pop("feature_value").alias("variance"),
            F.min("feature_value").alias("lowest"),
            F.max("feature_value").alias("highest"),
        )
    )
    n_nonzero = F.col("n_nonzero")
    mean = F.col("mean")
    nonzero_fraction = F.try_divide(n_nonzero, F.lit(n_rows))
    squared_deviations = n_nonzero * (
        F.col("variance") + mean**2 * (1 - nonzero_fraction)
    )
    implicit_zero = F.when(n_nonzero < n_rows, 0.0)
    return (
        features.describe(campaigns.sparkSession)
        .join(nonzero_stats, "feature_index", "left")
        .fillna(0)
        .select(
            "feature",
            "feature_index",
            "n_nonzero",
            (mean * nonzero_fraction).alias("mean_value"),
            F.sqrt(squared_deviations / max(n_rows - 1, 1)).alias("stddev_value"),
            F.least("lowest", implicit_zero).alias("min_value"),
            F.greatest("highest", implicit_zero).alias("max_value"),
        )
    )


def logistic_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's coefficient on its original scale, with the intercept at index -1."""
    features, regression = model.stages
    intercept = {
        "feature": "intercept",
        "feature_index": -1,
        "weight": regression.intercept,
    }
    return features.describe(spark, weight=regression.coefficients.toArray()).union(
        from_records(
            spark, [intercept], "feature string, feature_index int, weight double"
        )
    )


def loss_history(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the loss per iteration of a newly fitted logistic model (0 is the initial loss)."""
    objectives = model.stages[-1].summary.objectiveHistory
    rows = [{"iteration": i, "objective": value} for i, value in enumerate(objectives)]
    return from_records(spark, rows, "iteration int, objective double")


def explain_scores(
    model: PipelineModel, campaigns: DataFrame, keep: list[str]
) -> DataFrame:
    """Decompose each logistic score into the intercept and one additive effect per input column."""
    features, regression = model.stages
    effect_cols = [
        f"{_EFFECT_NAMES.get(source, source)}_effect" for source in features.spans
    ]
    span_ends = [span.stop for span in features.spans.values()]
    weights = regression.coefficients.toArray()

    def sum_effects(vectors: pa.Array) -> pa.Array:
        effects = SparseRows.from_vectors(vectors).scaled(weights)
        sums = np.zeros((len(span_ends), effects.n_rows))
        np.add.at(
            sums,
            (np.searchsorted(span_ends, effects.indices, "right"), effects.rows),
            effects.values,
        )
        return pa.StructArray.from_arrays(list(sums), effect_cols)

    effects_udf = F.arrow_udf(
        sum_effects, ", ".join(f"`{name}` double" for name in effect_cols)
    )
    vector = features.vector(campaigns.sparkSession)
    intercept = F.lit(regression.intercept)
    margin = sum(map(F.col, effect_cols), intercept)
    return (
        campaigns.select(*keep, effects_udf(vector).alias("effects"))
        .select(*keep, "effects.*")
        .select(
            *keep,
            sigmoid(margin).alias("probability"),
            intercept.alias("intercept"),
            *effect_cols,
        )
    )


def tree_rules(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per tree node, including the name of its split feature."""
    features, classifier = model.stages
    feature_names = features.names
    rows = [
        {
            **asdict(node),
            "depth": node.depth,
            "feature": (
                None if node.is_leaf else feature_names[node.feature_index].as_py()
            ),
            "prediction": node.prediction,
        }
        for node in classifier.tree.nodes
    ]
    return from_records(
        spark,
        rows,
        "node_id int, depth int, feature string, threshold double, n_rows bigint, "
        "n_succeeded bigint, prediction int",
    )


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's split count and its fraction of the tree's total impurity decrease."""
    features, classifier = model.stages
    n_splits = np.zeros(features.n_features, np.int32)
    gains = np.zeros(features.n_features)
    tree = classifier.tree
    for node in tree.nodes:
        if not node.is_leaf:
            n_splits[node.feature_index] += 1
            gains[node.feature_index] += tree.worth(node)
    return features.describe(
        spark, n_splits=n_splits, importance=gains / (gains.sum() or 1.0)
    )
