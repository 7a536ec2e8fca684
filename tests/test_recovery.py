"""Test that results are unaffected by task failures and lost cached partitions."""

import pytest
from pyspark.sql import DataFrame

from pledgecast.ml.models import fit_converged_logistic, fit_tree
from pledgecast.ml.tree import growing
from pledgecast.operators import terms
from pledgecast.plans import inputs
from pledgecast.schema import KEY
from tests.support import rows, with_task_failures


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    return inputs.clean(spark, odd_dir)


def test_task_retries_do_not_double_count_terms(clean):
    def compute_tfidf(documents_df: DataFrame) -> list[tuple]:
        return rows(terms.tfidf(documents_df, terms.fit_idf(documents_df), [KEY]))

    assert compute_tfidf(with_task_failures(clean)) == compute_tfidf(clean)


def test_task_retries_do_not_change_logistic_model(clean):
    expected = fit_converged_logistic(clean).stages[-1]
    actual = fit_converged_logistic(with_task_failures(clean)).stages[-1]
    assert actual.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-5
    )


def test_task_retries_and_cache_loss_do_not_change_tree(spark, clean, monkeypatch):
    expected = fit_tree(clean, max_depth=3).stages[-1].tree.nodes
    original_best_splits = growing._best_splits

    def find_splits_and_clear_cache(*args):
        splits = original_best_splits(*args)
        spark.catalog.clearCache()
        return splits

    monkeypatch.setattr(growing, "_best_splits", find_splits_and_clear_cache)
    assert (
        fit_tree(with_task_failures(clean), max_depth=3).stages[-1].tree.nodes
        == expected
    )
