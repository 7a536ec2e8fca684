"""Fit and apply campaign models, each a ``PipelineModel`` of a feature model and a classifier."""

from collections.abc import Callable, Hashable, Mapping
from contextlib import AbstractContextManager

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import coalesce_small_partitions, staged
from pledgecast.functions.numbers import sigmoid
from pledgecast.functions.vectors import dense_element
from pledgecast.ml.features import FeatureModel, Featurizer
from pledgecast.ml.logistic import (
    STANDARD_MIN_DF,
    converged_logistic_regression,
    logistic_regression,
)
from pledgecast.ml.tree import SparseTreeClassifier
from pledgecast.operators.cleaning import CleaningRules
from pledgecast.operators.evaluation import accuracy, confusion_matrix
from pledgecast.operators.reshaping import explode_named_rows
from pledgecast.schema import FAILED, LABEL, SUCCEEDED
from pledgecast.sources.records import from_records

PersistStrategy = Callable[[DataFrame], AbstractContextManager[DataFrame]]


def encode_training_data(
    training: DataFrame, features: FeatureModel, keep: PersistStrategy = staged
) -> AbstractContextManager[DataFrame]:
    """Encode ``training`` as vectors and labels, persisted for reuse across solver iterations."""
    return keep(features.transform(training).select("features", LABEL))


def fit_encoded(
    examples: DataFrame, features: FeatureModel, classifier: Estimator
) -> PipelineModel:
    """Fit any ``pyspark.ml`` classifier on the output of ``encode_training_data``."""
    if isinstance(classifier, LogisticRegression):
        examples = coalesce_small_partitions(examples)
    if examples.select(LABEL).isEmpty():
        raise ValueError("there are no rows to learn from")
    return PipelineModel([features, classifier.fit(examples)])


def fit_classifier(
    training: DataFrame,
    features: FeatureModel,
    classifier: Estimator,
    keep: PersistStrategy = staged,
) -> PipelineModel:
    """Fit a classifier using an already fitted feature model, encoding each row once."""
    with encode_training_data(training, features, keep) as examples:
        return fit_encoded(examples, features, classifier)


def fit_model(
    training: DataFrame, classifier: Estimator, min_df: int = 1
) -> PipelineModel:
    """Fit both the feature model and the classifier using only ``training``."""
    return fit_classifier(training, Featurizer(minDF=min_df).fit(training), classifier)


def fit_logistic(
    training: DataFrame, min_df: int = 1, penalty: float = 0.0
) -> PipelineModel:
    """Fit the default logistic model, limited to 20 iterations."""
    return fit_model(training, logistic_regression(penalty), min_df)


def fit_converged_logistic(
    training: DataFrame, min_df: int = STANDARD_MIN_DF
) -> PipelineModel:
    """Fit a well-regularised logistic model to convergence, for use in evaluation."""
    return fit_model(training, converged_logistic_regression(), min_df)


def fit_tree(
    training: DataFrame, max_depth: int = 5, max_bins: int = 32, min_df: int = 1
) -> PipelineModel:
    """Fit a decision tree, using the full vocabulary by default."""
    return fit_model(
        training, SparseTreeClassifier(maxDepth=max_depth, maxBins=max_bins), min_df
    )


def with_rules(model: PipelineModel, rules: CleaningRules) -> PipelineModel:
    """Return a copy of the model that records the cleaning ``rules`` used on its training data."""
    features, classifier = model.stages
    return PipelineModel(
        [features.copy({features.cleaningRules: rules.to_json()}), classifier]
    )


def get_cleaning_rules(model: PipelineModel) -> CleaningRules:
    """Return the model's saved cleaning rules, which must be applied to raw rows before scoring."""
    return CleaningRules.from_json(model.stages[0].getOrDefault("cleaningRules"))


def score(model: PipelineModel, campaigns: DataFrame) -> DataFrame:
    """Add the success ``probability`` and a 0/1 ``prediction`` to cleaned batch or streaming data.

    ``raw_0`` and ``raw_1`` are the raw predictions for the two labels. For a tree, they are the
    training label counts in the leaf given by ``leaf_id``. For a logistic model, they are
    ``-margin`` and ``margin``.
    """
    classifier = model.stages[-1]
    raw_prediction = F.col("rawPrediction")
    columns = {
        f"raw_{label}": dense_element(raw_prediction, label)
        for label in (FAILED, SUCCEEDED)
    }
    if isinstance(classifier, LogisticRegressionModel):
        columns["margin"] = dense_element(raw_prediction, SUCCEEDED)
    scored = model.transform(campaigns).withColumns(
        _prediction_columns(classifier) | columns
    )
    return scored.drop("features", "rawPrediction")


def predict_with_classifiers(
    examples: DataFrame, classifiers: Mapping[Hashable, tuple[str, Model]]
) -> DataFrame:
    """Return the label, ``model``, ``probability`` and ``prediction`` per classifier in one pass.

    ``classifiers`` maps each name to a pair: the feature vector column in ``examples`` and the
    fitted classifier.
    """
    predictions = {}
    for i, (name, (column, classifier)) in enumerate(classifiers.items()):
        scored = classifier.transform(examples.withColumn("features", F.col(column)))
        output_cols = {
            f"{field}_{i}": value
            for field, value in _prediction_columns(classifier).items()
        }
        examples = scored.withColumns(output_cols).select(
            *examples.columns, *output_cols
        )
        predictions[name] = {
            alias.rpartition("_")[0]: F.col(alias) for alias in output_cols
        }
    return examples.select(LABEL, explode_named_rows("model", predictions))


def compare_models(models: Mapping[str, PipelineModel], test: DataFrame) -> DataFrame:
    """Compute confusion counts and accuracy per ``model``, encoding rows once per feature model."""
    spark = test.sparkSession
    columns, classifiers = {}, {}
    for name, model in models.items():
        features, classifier = model.stages
        classifiers[name] = (
            columns.setdefault(features, f"vectors_{len(columns)}"),
            classifier,
        )
    vectors = [
        features.vector(spark).alias(column) for features, column in columns.items()
    ]
    predictions = predict_with_classifiers(test.select(LABEL, *vectors), classifiers)
    matrix = confusion_matrix(predictions, ["model"])
    model_names = from_records(
        spark, [{"model": name} for name in models], "model string"
    )
    return accuracy(
        matrix.unionByName(model_names, allowMissingColumns=True), ["model"]
    )


def _prediction_columns(classifier: Model) -> dict[str, Column]:
    if isinstance(classifier, LogisticRegressionModel):
        # MLlib computes 1 - P(failure), which loses precision for small success probabilities.
        probability = sigmoid(dense_element("rawPrediction", SUCCEEDED))
        prediction = probability > classifier.getThreshold()
    else:
        probability = dense_element("probability", SUCCEEDED)
        prediction = F.col("prediction")
    return {"probability": probability, "prediction": prediction.cast("int")}
