"""Tests for classification metrics and baselines."""

import numpy as np
import pytest

from pledgecast.ml.baselines import baseline_confusion
from pledgecast.operators import evaluation
from tests.brute_force import roc_auc
from tests.support import assert_same_rows, rows, table

SCORES_SCHEMA = "final_status int, probability double"


def test_accuracy_reports_zero_for_missing_cells_and_null_for_empty_input(spark):
    scored_df = table(
        spark, "final_status int, prediction int", [(1, 1), (1, 1), (1, 1), (0, 1)]
    )
    confusion_df = evaluation.confusion_matrix(scored_df)
    assert rows(confusion_df) == [(0, 1, 1), (1, 1, 3)]
    assert rows(evaluation.accuracy(confusion_df)) == [
        (4, 3, 3, 1, 0, 0, 3, 0.75, 0.25)
    ]
    assert rows(evaluation.accuracy(confusion_df.limit(0))) == [
        (0, 0, 0, 0, 0, 0, 0, None, None)
    ]


def test_probability_equal_to_threshold_is_predicted_negative(spark):
    thresholds = [pct / 100 for pct in range(101)]
    scores = [
        *thresholds,
        *np.nextafter(thresholds[1:], 0),
        *np.nextafter(thresholds[:-1], 1),
    ]
    sweep_df = evaluation.threshold_sweep(
        table(spark, SCORES_SCHEMA, [(1, score) for score in scores])
    )
    assert rows(sweep_df, "threshold_pct", "tp", "n_rows") == [
        (pct, sum(score > pct / 100 for score in scores), len(scores))
        for pct in range(1, 100)
    ]


def test_ratios_with_zero_denominator_are_null(spark):
    sweep_df = evaluation.threshold_sweep(table(spark, SCORES_SCHEMA, [(0, 0.5)]))
    ratios = rows(
        sweep_df, "threshold_pct", "accuracy", "precision_rate", "recall_rate"
    )
    assert ratios[48:50] == [(49, 0.0, 0.0, None), (50, 1.0, None, None)]
    assert len(rows(evaluation.threshold_sweep(table(spark, SCORES_SCHEMA, [])))) == 99


def test_calibration_keeps_empty_bins_and_assigns_probability_one_to_last_bin(spark):
    scored_df = table(spark, SCORES_SCHEMA, [(0, 0.0), (1, 0.75), (0, 1.0)])
    assert rows(evaluation.calibration_table(scored_df, n_bins=4)) == [
        (0, 3, 1, 0, 0.0, 0.0),
        (1, 3, 0, 0, None, None),
        (2, 3, 0, 0, None, None),
        (3, 3, 2, 1, 0.875, 0.5),
    ]


def test_auc_is_exact_with_tied_and_tightly_clustered_scores(spark):
    rng = np.random.default_rng(8)
    tied_scores = rng.random(300).round(2)
    clustered_scores = rng.random(300) * 1e-30
    scores = np.concatenate([np.full(300, 0.5), tied_scores, clustered_scores])
    y_true = (rng.random(900) < 0.2 + scores / 2).astype(int)
    records = [("mixed", int(y), float(p)) for y, p in zip(y_true, scores, strict=True)]
    metrics_df = evaluation.compute_auc_and_brier(
        table(spark, f"part string, {SCORES_SCHEMA}", [*records, ("alone", 1, 0.75)]),
        ["part"],
    )
    brier = np.mean((scores - y_true) ** 2)
    assert_same_rows(
        metrics_df.collect(),
        [
            ("mixed", 900, y_true.sum(), roc_auc(scores, y_true), brier),
            ("alone", 1, 1, None, 0.0625),
        ],
    )
    assert rows(evaluation.compute_auc_and_brier(table(spark, SCORES_SCHEMA, []))) == [
        (0, 0, None, None)
    ]


@pytest.mark.parametrize(("country", "prediction"), [("AT", 0), ("UP", 1), ("NEW", 0)])
def test_baselines_predict_positive_only_above_threshold(spark, country, prediction):
    at_threshold = [("AT", "train", int(i < 3)) for i in range(10)]
    above_threshold = [("UP", "train", int(i < 7)) for i in range(10)]
    schema = "country2 string, subset string, final_status int"
    confusion_df = baseline_confusion(
        table(spark, schema, [*at_threshold, *above_threshold, (country, "test", 1)])
    )
    predictions = rows(confusion_df.where("subset = 'test'"), "baseline", "prediction")
    assert predictions == [("country_rate", prediction), ("majority", 0)]
