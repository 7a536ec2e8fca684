"""Model evaluation queries: baselines and metrics by country, threshold and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.execution import repartition_for_cores
from pledgecast.ml import ablation, backtest
from pledgecast.ml.baselines import baseline_confusion
from pledgecast.ml.models import fit_converged_logistic, score
from pledgecast.operators import evaluation
from pledgecast.operators.cleaning import clean_campaigns
from pledgecast.operators.splitting import with_subset
from pledgecast.plans import inputs
from pledgecast.schema import KEY, LABEL


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set confusion matrices for the two baseline models."""
    return (
        _build_baseline_confusion(spark, data_dir)
        .where("subset = 'test'")
        .drop("subset")
    )


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's accuracy and error rate on the training and test sets."""
    metrics = evaluation.accuracy(
        _build_baseline_confusion(spark, data_dir), ["baseline", "subset"]
    )
    return metrics.select(
        "baseline", "subset", "n_rows", "n_correct", "accuracy", "error_rate"
    )


def converged_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set probabilities with a logistic regression trained to convergence."""
    return _score_test_set(spark, data_dir).select(KEY, LABEL, "probability")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the converged logistic model's confusion matrix on the test set."""
    return evaluation.confusion_matrix(_score_test_set(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the converged logistic model's test accuracy, error rate and underlying counts."""
    return evaluation.accuracy(confusion_matrix(spark, data_dir))


def accuracy_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the converged logistic model's test metrics by country for error analysis."""
    matrix = evaluation.confusion_matrix(_score_test_set(spark, data_dir), ["country2"])
    return evaluation.accuracy(matrix, ["country2"]).drop("n_correct", "error_rate")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the converged logistic model's test metrics at every threshold, not just 0.3."""
    return evaluation.threshold_sweep(_score_test_set(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the converged logistic model's test probabilities with observed success rates."""
    calibration = evaluation.calibration_table(_score_test_set(spark, data_dir))
    return calibration.withColumnRenamed("n_scored", "n_test")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the converged logistic model's AUC and Brier score on the training and test sets."""
    campaigns = with_subset(inputs.corpus(spark, data_dir))
    model = fit_converged_logistic(campaigns.where("subset = 'train'"))
    return evaluation.compute_auc_and_brier(score(model, campaigns), ["subset"])


def backtest_by_year(
    spark: SparkSession, data_dir: str, test_years: tuple[int, ...] = (2021, 2022, 2023)
) -> DataFrame:
    """Backtest the converged logistic model's accuracy by year, training on prior years."""
    raw_with_month = inputs.with_launch_month(
        repartition_for_cores(inputs.table(spark, data_dir, "campaigns"))
    )
    campaigns = clean_campaigns(raw_with_month).withColumn(
        "launch_year", F.year("launch_month")
    )
    return backtest.backtest_by_year(campaigns, "launch_year", test_years)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ablate the converged logistic model's text, goal, duration and categorical features."""
    return ablation.feature_ablation(*inputs.training_and_test(spark, data_dir))


def _build_baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_confusion(with_subset(inputs.clean(spark, data_dir)))


def _score_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    training, test = inputs.training_and_test(spark, data_dir)
    return score(fit_converged_logistic(training), test)
