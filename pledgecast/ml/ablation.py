"""Feature ablation: measure each feature group's contribution by retraining without it."""

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType

import numpy as np
from pyspark.ml import Model
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import run_in_parallel
from pledgecast.ml.features import Featurizer
from pledgecast.ml.logistic import STANDARD_MIN_DF, converged_logistic_regression
from pledgecast.ml.models import (
    encode_training_data,
    fit_encoded,
    predict_with_classifiers,
)
from pledgecast.schema import CATEGORY_FEATURES, LABEL, TEXT
from pledgecast.sources.records import from_records

FEATURE_GROUPS = MappingProxyType(
    {
        "nothing": (),
        "text": (TEXT,),
        "goal": ("goal",),
        "durations": ("days_campaign", "hours_prepa"),
        "codes": CATEGORY_FEATURES,
    }
)


def feature_ablation(
    train_df: DataFrame,
    test_df: DataFrame,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
    min_df: int = STANDARD_MIN_DF,
) -> DataFrame:
    """Return the converged logistic model's test accuracy and Brier score without each group.

    Rows are encoded once. A group is ablated by zeroing its features, which then get zero weight.
    All models are evaluated in a single pass.
    """
    spark = train_df.sparkSession
    feature_model = Featurizer(minDF=min_df).fit(train_df)
    sources = feature_model.table["source"].to_numpy()
    keep_masks = {
        name: ~np.isin(sources, list(columns)) for name, columns in groups.items()
    }
    mask_stages = {
        name: ElementwiseProduct(
            scalingVec=1.0 * mask, inputCol="whole", outputCol=f"no_{name}"
        )
        for name, mask in keep_masks.items()
    }

    with encode_training_data(train_df, feature_model) as encoded_df:

        def fit_ablated(stage: ElementwiseProduct) -> tuple[str, Model]:
            masked_df = stage.transform(
                encoded_df.withColumnRenamed("features", "whole")
            )
            ablated_df = masked_df.select(
                F.col(stage.getOutputCol()).alias("features"), LABEL
            )
            model = fit_encoded(
                ablated_df, feature_model, converged_logistic_regression()
            )
            return stage.getOutputCol(), model.stages[-1]

        classifiers = run_in_parallel(
            spark,
            [partial(fit_ablated, stage) for stage in mask_stages.values()],
            len(mask_stages),
        )

    eval_df = feature_model.transform(test_df).select(
        F.col("features").alias("whole"), LABEL
    )
    for stage in mask_stages.values():
        eval_df = stage.transform(eval_df)
    metrics_df = (
        predict_with_classifiers(
            eval_df, dict(zip(mask_stages, classifiers, strict=True))
        )
        .groupBy(F.col("model").alias("left_out"))
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(F.col("prediction") == F.col(LABEL)).alias("n_correct"),
            F.avg((F.col("probability") - F.col(LABEL)) ** 2).alias("brier"),
        )
    )
    feature_counts = [
        {"left_out": name, "n_features": int(mask.sum())}
        for name, mask in keep_masks.items()
    ]
    return (
        from_records(spark, feature_counts, "left_out string, n_features int")
        .join(metrics_df, "left_out", "left")
        .fillna(0, ["n_test", "n_correct"])
        .withColumn("accuracy", F.try_divide("n_correct", "n_test"))
        .select("left_out", "n_features", "n_test", "n_correct", "accuracy", "brier")
    )
