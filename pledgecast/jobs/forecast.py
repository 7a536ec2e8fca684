"""Forecast outcomes of live campaigns, using a saved model or end to end from raw CSV files."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.jobs.preprocess import preprocess
from pledgecast.ml.logistic import STANDARD_MIN_DF, STANDARD_PENALTY
from pledgecast.ml.models import fit_logistic, get_cleaning_rules, score, with_rules
from pledgecast.ml.store import load_model, read_model, write_model
from pledgecast.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    prepare_campaigns,
)
from pledgecast.operators.splitting import TEST_SPLIT
from pledgecast.schema import KEY
from pledgecast.sources.commits import CommitFolder, files_fingerprint, fingerprint
from pledgecast.sources.files import read_parquet, write_parquet


def forecast(model: PipelineModel, live_df: DataFrame) -> DataFrame:
    """Clean raw live campaigns with the model's rules and return probabilities and predictions."""
    campaigns_df = prepare_campaigns(live_df, get_cleaning_rules(model))
    return score(model, campaigns_df).select(KEY, "probability", "prediction")


def score_campaigns(
    spark: SparkSession, model_path: str, live_path: str, output_path: str
) -> DataFrame:
    """Score the live campaigns at ``live_path`` with a saved model and write the scores."""
    scores_df = forecast(load_model(spark, model_path), read_parquet(spark, live_path))
    return write_parquet(scores_df, output_path)


def csv_to_scores(
    spark: SparkSession,
    csv_path: str,
    live_path: str,
    work_path: str,
    *,
    schema: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    min_df: int = STANDARD_MIN_DF,
    penalty: float = STANDARD_PENALTY,
) -> DataFrame:
    """Clean, train and score in a single run that can resume after any interruption.

    Each stage commits its output under ``work_path``, keyed by a fingerprint of its settings and
    its input files' names, sizes and modification times. A rerun skips committed stages, and
    changing a setting or file recomputes only the stages that depend on it.
    """
    stages = CommitFolder(spark, work_path)
    csv_hash, live_hash = (
        files_fingerprint(spark, path) for path in (csv_path, live_path)
    )

    def clean(path: str) -> None:
        preprocess(spark, csv_path, path, schema=schema, rules=rules)

    clean_path = stages.ensure(f"clean-{fingerprint(csv_hash, schema, rules)}", clean)
    train_df, _ = TEST_SPLIT.split(read_parquet(spark, clean_path))

    def fit(path: str) -> None:
        write_model(
            spark, with_rules(fit_logistic(train_df, min_df, penalty), rules), path
        )

    model_path = stages.ensure(f"model-{fingerprint(clean_path, min_df, penalty)}", fit)

    def predict(path: str) -> None:
        model = read_model(spark, model_path)
        forecast(model, read_parquet(spark, live_path)).select(
            KEY,
            F.lit(train_df.count()).cast("bigint").alias("n_train"),
            F.lit(model.stages[0].n_terms).alias("n_terms"),
            "probability",
            "prediction",
        ).write.parquet(path)

    return read_parquet(
        spark, stages.ensure(f"scores-{fingerprint(model_path, live_hash)}", predict)
    )
