"""Walk-forward backtesting: train on prior years and evaluate on the following year."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import run_in_parallel
from pledgecast.ml.features import Featurizer
from pledgecast.ml.logistic import STANDARD_MIN_DF, converged_logistic_regression
from pledgecast.ml.models import fit_classifier, score
from pledgecast.operators.outcomes import success_rates
from pledgecast.schema import LABEL
from pledgecast.sources.records import from_records

_RESULT_SCHEMA = "test_year int, n_train bigint, n_terms int, n_test bigint, n_positive bigint, n_correct bigint"


def backtest_by_year(
    clean_df: DataFrame,
    year_column: str,
    test_years: Sequence[int],
    min_df: int = STANDARD_MIN_DF,
) -> DataFrame:
    """Evaluate each test year with features and a model fitted on earlier years only.

    Rows with a null year are excluded. Accuracy is null if the test year has no rows, or if its
    training data does not contain both classes.
    """
    year = F.col(year_column)
    yearly_stats = success_rates(
        clean_df.where(year <= max(test_years)), year_column
    ).collect()

    def evaluate(test_year: int) -> dict:
        train_stats = [row for row in yearly_stats if row[year_column] < test_year]
        test_stats = [row for row in yearly_stats if row[year_column] == test_year]
        train_df = clean_df.where(year < test_year)
        feature_model = Featurizer(minDF=min_df).fit(train_df)
        result = {
            "test_year": test_year,
            "n_train": sum(row.n_rows for row in train_stats),
            "n_terms": feature_model.n_terms,
            "n_test": sum(row.n_rows for row in test_stats),
            "n_positive": sum(row.n_succeeded for row in test_stats),
        }
        if (
            test_stats
            and 0 < sum(row.n_succeeded for row in train_stats) < result["n_train"]
        ):
            model = fit_classifier(
                train_df, feature_model, converged_logistic_regression()
            )
            scored_df = score(model, clean_df.where(year == test_year))
            n_correct = F.count_if(F.col("prediction") == F.col(LABEL))
            [[result["n_correct"]]] = scored_df.agg(n_correct).collect()
        return result

    spark = clean_df.sparkSession
    results = run_in_parallel(
        spark, [partial(evaluate, test_year) for test_year in test_years]
    )
    results_df = from_records(spark, results, _RESULT_SCHEMA)
    return results_df.withColumn("accuracy", F.try_divide("n_correct", "n_test"))
