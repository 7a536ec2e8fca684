"""Test model queries with no SQL equivalent against exact solutions and reference computations."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from pledgecast.ml.models import fit_logistic, fit_tree, score
from pledgecast.plans import (
    cleaning_sql,
    evaluation,
    ingest_sql,
    inputs,
    models,
    streams,
)
from pledgecast.plans import common_sql as sql
from pledgecast.schema import KEY, LABEL
from tests import brute_force
from tests.brute_force import FeatureLayout, ExactLogisticModel, labels
from tests.support import assert_same_rows, rows, run_sql, working_ahead

QUERIES = [
    evaluation.converged_logistic,
    evaluation.confusion_matrix,
    evaluation.accuracy,
    evaluation.accuracy_by_country,
    evaluation.threshold_sweep,
    evaluation.calibration_table,
    evaluation.ranking_quality,
    models.explain_scores,
    models.score_with_exported_model,
    models.realign_shifted_rows,
    evaluation.feature_ablation,
    models.retrain_and_promote_job,
    streams.stream_score_campaigns,
    streams.stream_model_accuracy,
    models.train_logistic,
    models.score_logistic,
    models.logistic_loss_history,
    models.tune_logistic,
    models.resume_grid_search,
    models.refit_saved_search,
    models.score_batch,
    models.score_with_saved_search,
    models.csv_to_scores_job,
    models.train_tree,
    models.score_tree,
    models.score_with_saved_tree,
    models.portable_scoring_job,
    models.tree_feature_importance,
    models.tune_tree,
    models.save_tuned_model,
    models.train_job,
]


def query_records(data_dir: str, statement: str) -> list[dict]:
    return run_sql(data_dir, f"{sql.WITH_CLEAN} {statement}").to_pylist()


def where(records: list[dict], **filters) -> list[dict]:
    return [
        row
        for row in records
        if all(row[name] == value for name, value in filters.items())
    ]


def assert_scores(
    result_df, records: list[dict], expected: np.ndarray, key: str = KEY
) -> None:
    expected_rows = sorted(zip([row[key] for row in records], expected, strict=True))
    np.testing.assert_allclose(
        rows(result_df, key, "probability"), expected_rows, rtol=0, atol=1e-6
    )


def confusion_counts(y_pred: np.ndarray, y_true: np.ndarray) -> tuple[int, ...]:
    counts = Counter(zip(y_pred, y_true, strict=True))
    return counts[1, 1], counts[1, 0], counts[0, 1], counts[0, 0]


@pytest.fixture(scope="module")
def run(spark, data_dir):
    with working_ahead(
        lambda query: query(spark, data_dir), zip(QUERIES)
    ) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def clean(data_dir):
    return query_records(
        data_dir, f"SELECT *, year({sql.LAUNCH_MONTH}) AS year FROM clean"
    )


@pytest.fixture(scope="module")
def training(clean):
    return where(clean, subset="train")


@pytest.fixture(scope="module")
def held_out(clean):
    return where(clean, subset="test")


@pytest.fixture(scope="module")
def live(data_dir):
    return query_records(data_dir, "SELECT * FROM live ORDER BY project_id")


@pytest.fixture(scope="module")
def merged(data_dir):
    """Return the campaigns after merging the feed, with each row's subset and fold."""
    records = run_sql(data_dir, cleaning_sql.MERGED_CAMPAIGNS).to_pylist()
    for row in records:
        row["subset"] = (
            "train" if brute_force.split_bucket(42, row[KEY]) < 90 else "test"
        )
        row["fold"] = (
            "fit" if brute_force.split_bucket(43, row[KEY]) < 70 else "validation"
        )
    return records


@pytest.fixture(scope="module")
def optimum(training):
    return ExactLogisticModel(training)


@pytest.fixture(scope="module")
def chances(optimum, held_out):
    return optimum.probabilities(held_out)


@pytest.fixture(scope="module")
def all_features(training):
    return FeatureLayout(training)


class TestConvergedModel:
    def test_scores_match_exact_model(self, run, held_out, chances):
        assert_scores(run(evaluation.converged_logistic), held_out, chances)

    def test_scores_match_exact_model_on_edge_cases(self, spark, odd_dir):
        edge_cases = query_records(odd_dir, "SELECT * FROM clean")
        test_rows = where(edge_cases, subset="test")
        expected = ExactLogisticModel(where(edge_cases, subset="train")).probabilities(
            test_rows
        )
        assert_scores(
            evaluation.converged_logistic(spark, odd_dir), test_rows, expected
        )

    def test_confusion_matrix_and_accuracy(self, run, held_out, chances):
        tp, fp, fn, tn = confusion_counts(chances > 0.3, labels(held_out))
        matrix = rows(run(evaluation.confusion_matrix))
        assert matrix == [(0, 0, tn), (0, 1, fp), (1, 0, fn), (1, 1, tp)]
        summary = rows(run(evaluation.accuracy), "n_rows", "accuracy")
        assert summary == [(len(held_out), (tp + tn) / len(held_out))]

    def test_accuracy_by_country(self, run, held_out, optimum):
        expected = []
        for country in {row["country2"] for row in held_out}:
            group = where(held_out, country2=country)
            tp, fp, fn, tn = confusion_counts(
                optimum.probabilities(group) > 0.3, labels(group)
            )
            expected.append(
                (country, len(group), tp + fn, tp, fp, fn, tn, (tp + tn) / len(group))
            )
        assert_same_rows(run(evaluation.accuracy_by_country).collect(), expected)

    def test_threshold_sweep(self, run, held_out, chances):
        sweep_df = run(evaluation.threshold_sweep)
        assert rows(sweep_df, "threshold_pct", "tp", "fp", "fn", "tn") == [
            (pct, *confusion_counts(chances > pct / 100, labels(held_out)))
            for pct in range(1, 100)
        ]

    def test_calibration_table(self, run, held_out, chances):
        bins = (chances * 10).astype(int)
        calibration_df = run(evaluation.calibration_table)
        assert rows(calibration_df, "bin_no", "n_test", "n_rows", "n_succeeded") == [
            (
                bin_no,
                len(bins),
                np.sum(bins == bin_no),
                labels(held_out)[bins == bin_no].sum(),
            )
            for bin_no in range(10)
        ]

    def test_auc_and_brier_score(self, run, clean, optimum):
        results = run(evaluation.ranking_quality).collect()
        assert {result.subset for result in results} == {"train", "test"}
        for result in results:
            subset_rows = where(clean, subset=result.subset)
            scores = optimum.probabilities(subset_rows)
            y_true = labels(subset_rows)
            auc = brute_force.roc_auc(scores, y_true)
            brier = (scores - y_true) ** 2
            assert result[1:] == pytest.approx(
                (len(subset_rows), y_true.sum(), auc, brier.mean())
            )

    def test_feature_contributions(self, run, live, optimum):
        explained = run(models.explain_scores).orderBy(KEY).toPandas()
        contributions = optimum.features.matrix(live) * optimum.weights
        names = np.array(optimum.features.names)
        for group in ("text", "days", "hours", "goal", "country", "currency"):
            mask = np.char.startswith(names, "term:" if group == "text" else group)
            effect = explained[f"{group}_effect"]
            np.testing.assert_allclose(
                effect, contributions[:, mask].sum(axis=1), rtol=1e-4, atol=1e-5
            )
        np.testing.assert_allclose(explained.intercept, optimum.intercept, atol=1e-5)
        np.testing.assert_allclose(
            explained.probability, optimum.probabilities(live), atol=1e-5
        )

    def test_exported_scores(self, run, live, optimum):
        scores_df = run(models.score_with_exported_model)
        assert_scores(scores_df, live, optimum.probabilities(live))

    def test_realigned_rows_are_scored_on_restored_values(self, run, optimum, tmp_path):
        realigned_df = run(models.realign_shifted_rows)
        realigned_df.write.parquet(f"{tmp_path}/realigned.parquet")
        cleaned = run_sql(
            str(tmp_path), f"SELECT * FROM {sql.prepare_rows('realigned')}"
        ).to_pylist()
        assert any(row["shifted_by"] for row in cleaned)
        assert_scores(realigned_df, cleaned, optimum.probabilities(cleaned))

    def test_ablation_matches_training_on_constant_columns(
        self, run, training, held_out, optimum
    ):
        ablations = {
            "nothing": {},
            "text": {"text": ""},
            "goal": {"goal": 0},
            "durations": {"days_campaign": 0, "hours_prepa": 0},
            "codes": {"country2": "", "currency2": ""},
        }
        n_terms = optimum.features.n_terms
        dim = len(optimum.features.names)
        feature_counts = dict(
            zip(ablations, [dim, dim - n_terms, dim - 1, dim - 2, n_terms + 3])
        )
        results = {
            row.left_out: row for row in run(evaluation.feature_ablation).collect()
        }
        assert set(results) == set(ablations)
        for name, overrides in ablations.items():
            probs = ExactLogisticModel(
                [row | overrides for row in training]
            ).probabilities(held_out)
            correct = (probs > 0.3) == labels(held_out)
            brier = (probs - labels(held_out)) ** 2
            expected = (
                feature_counts[name],
                len(correct),
                correct.sum(),
                correct.mean(),
                brier.mean(),
            )
            assert results[name][1:] == pytest.approx(expected)

    def test_retraining_compares_old_and_new_models_on_merged_table(
        self, run, training, merged, live, optimum
    ):
        new_train = where(merged, subset="train")
        test = where(merged, subset="test")
        exact_models = [optimum, ExactLogisticModel(new_train)]
        old, new = (
            np.sum((m.probabilities(test) > 0.3) == labels(test)) for m in exact_models
        )
        result = run(models.retrain_and_promote_job).orderBy(KEY).toPandas()
        summary = (len(training), len(new_train), len(test), old, new, new > old)
        assert set(result.iloc[:, 1:7].itertuples(index=False)) == {summary}
        probs = np.column_stack([m.probabilities(live) for m in exact_models])
        np.testing.assert_allclose(result.filter(like="probability"), probs, atol=1e-6)
        assert (result.prediction == (probs[:, int(new > old)] > 0.3)).all()

    def test_backtest(self, spark, data_dir, clean):
        expected = [(1900, 0, 0, 0, 0, None, None)]
        for year in (2021, 2022, 2023):
            train = [
                row for row in clean if row["year"] is not None and row["year"] < year
            ]
            test = where(clean, year=year)
            model = ExactLogisticModel(train)
            correct = (model.probabilities(test) > 0.3) == labels(test)
            counts = (len(train), model.features.n_terms, len(test), labels(test).sum())
            expected.append((year, *counts, correct.sum(), correct.mean()))
        result_df = evaluation.backtest_by_year(
            spark, data_dir, (1900, 2021, 2022, 2023)
        )
        assert_same_rows(result_df.collect(), expected)

    def test_streaming_scores(self, run, data_dir, optimum):
        feed = query_records(
            data_dir, f"SELECT DISTINCT * FROM {sql.prepare_rows('campaign_feed')}"
        )
        scores_df = run(streams.stream_score_campaigns)
        assert_scores(scores_df, feed, optimum.probabilities(feed), key="snapshot_id")
        assert scores_df.where("prediction != int(probability > 0.3)").isEmpty()

    def test_streaming_accuracy(self, run, data_dir, optimum):
        feed = query_records(
            data_dir,
            f"""SELECT DISTINCT *, make_timestamp(epoch_us(observed_at))::DATE AS day
            FROM {sql.clean_rows("campaign_feed")} ANTI JOIN campaigns USING (project_id)""",
        )
        for row in feed:
            row["week"] = row["day"] and row["day"] - timedelta(row["day"].weekday())
        expected = []
        for week in {row["week"] for row in feed}:
            group = where(feed, week=week)
            correct = (optimum.probabilities(group) > 0.3) == labels(group)
            expected.append(
                (week, len(group), labels(group).sum(), correct.sum(), correct.mean())
            )
        assert_same_rows(run(streams.stream_model_accuracy).collect(), expected)


class TestLogisticModel:
    def test_scores_match_reported_weights(self, run, clean, all_features):
        coefficients = run(models.train_logistic).orderBy("feature_index").toPandas()
        assert list(coefficients.feature) == ["intercept", *all_features.names]
        assert list(coefficients.feature_index) == list(
            range(-1, len(all_features.names))
        )
        weights = dict(zip(coefficients.feature, coefficients.weight, strict=True))
        margins = [
            sum(
                weights[name] * value
                for name, value in all_features.entries(row).items()
            )
            for row in clean
        ]
        scores_df = run(models.score_logistic)
        assert_scores(
            scores_df,
            clean,
            brute_force.sigmoid(np.array(margins) + weights["intercept"]),
        )

        scored = scores_df.toPandas()
        assert (scored.prediction == (scored.probability > 0.3)).all()
        train_scores = scored[scored.subset == "train"]
        loss = brute_force.log_loss(train_scores.margin, train_scores[LABEL])
        assert loss < 0.9 * brute_force.entropy(train_scores[LABEL])

    def test_loss_decreases_from_label_entropy_to_near_minimum(self, run, training):
        history = run(models.logistic_loss_history).orderBy("iteration").toPandas()
        exact_model = ExactLogisticModel(training, penalty=1e-7)
        assert (
            list(history.iteration) == list(range(len(history))) and len(history) <= 21
        )
        assert set(history.n_train) == {len(training)}
        assert set(history.n_features) == {len(exact_model.features.names)}
        assert history.objective[0] == pytest.approx(
            brute_force.entropy(labels(training))
        )
        assert history.objective.is_monotonic_decreasing
        assert (
            exact_model.objective
            <= history.objective.iloc[-1]
            <= 1.05 * exact_model.objective
        )

    def test_grid_search_approximates_exact_models_and_is_resumable(
        self, run, training
    ):
        fit = where(training, fold="fit")
        validation = where(training, fold="validation")
        results = run(models.tune_logistic).orderBy("grid_no").toPandas()
        assert list(results.min_df) == [55, 75, 95] * 4
        assert list(results.penalty[::3]) == [1e-7, 1e-5, 1e-3, 0.1]
        assert list(results.index[results.is_best]) == [results.accuracy.idxmax()]
        for point in results.itertuples():
            exact_model = ExactLogisticModel(fit, point.min_df, point.penalty)
            correct = (exact_model.probabilities(validation) > 0.3) == labels(
                validation
            )
            assert point.accuracy == pytest.approx(correct.mean(), abs=0.02)
            sizes = (exact_model.features.n_terms, len(fit), len(validation))
            assert (point.n_terms, point.n_fit, point.n_validation) == sizes

        resumed = run(models.resume_grid_search).orderBy("grid_no").toPandas()
        assert list(resumed.pop("run_no")) == [1] * 6 + [2] * 6
        pd.testing.assert_frame_equal(resumed, results[resumed.columns])

    def test_saved_grid_search_is_preserved_and_refitted_on_merged_table(
        self, run, merged
    ):
        results_df = run(models.refit_saved_search)
        saved_df = results_df.where("search_run = 'saved'").drop("search_run")
        assert_same_rows(saved_df.collect(), run(models.tune_logistic).collect())
        refitted = (
            results_df.where("search_run = 'refitted'").orderBy("grid_no").toPandas()
        )
        fit, validation = (
            where(merged, subset="train", fold=f) for f in ("fit", "validation")
        )
        assert list(refitted.grid_no[refitted.is_best]) == [
            refitted.accuracy.idxmax() + 1
        ]
        assert len(refitted) == 12
        for point in refitted[::4].itertuples():
            exact_model = ExactLogisticModel(fit, point.min_df, point.penalty)
            correct = (exact_model.probabilities(validation) > 0.3) == labels(
                validation
            )
            assert point.accuracy == pytest.approx(correct.mean(), abs=0.02)
            assert (point.n_terms, point.n_fit) == (
                exact_model.features.n_terms,
                len(fit),
            )

    def test_batch_scores_approximate_exact_model(self, run, training, live):
        scored = run(models.score_batch).orderBy(KEY).toPandas()
        expected = ExactLogisticModel(training, penalty=1e-7).probabilities(live)
        assert np.abs(scored.probability - expected).mean() < 0.03

    def test_saved_best_model_approximates_exact_model(self, run, training, live):
        scored = run(models.score_with_saved_search).orderBy(KEY).toPandas()
        exact_model = ExactLogisticModel(training, scored.min_df[0], scored.penalty[0])
        assert set(scored.n_grid_points) == {12}
        assert (
            np.abs(scored.probability - exact_model.probabilities(live)).mean() < 0.03
        )

    def test_scores_from_csv_approximate_exact_model(self, run, data_dir, live):
        csv_rows = run_sql(data_dir, ingest_sql.CLEAN_RECORDS).to_pylist()
        train = [
            row
            for row in csv_rows
            if not row[KEY] or brute_force.split_bucket(42, row[KEY]) < 90
        ]
        exact_model = ExactLogisticModel(train, penalty=1e-7)
        scored = run(models.csv_to_scores_job).orderBy(KEY).toPandas()
        assert set(zip(scored.n_train, scored.n_terms)) == {
            (len(train), exact_model.features.n_terms)
        }
        assert (
            np.abs(scored.probability - exact_model.probabilities(live)).mean() < 0.05
        )


class TestTreeModel:
    @pytest.fixture(scope="class")
    @classmethod
    def nodes(cls, run):
        return {node.node_id: node for node in run(models.train_tree).collect()}

    @staticmethod
    def path(nodes: dict, feature_values: dict) -> list:
        visited = [nodes[1]]
        while (node := visited[-1]).feature is not None:
            goes_right = feature_values.get(node.feature, 0) > node.threshold
            visited.append(nodes[2 * node.node_id + goes_right])
        return visited

    def leaf_score(
        self, nodes: dict, features: FeatureLayout, row: dict
    ) -> tuple[int, float, int]:
        leaf = self.path(nodes, features.entries(row))[-1]
        return leaf.node_id, leaf.n_succeeded / leaf.n_rows, leaf.prediction

    def test_node_statistics_match_training_rows(self, nodes, training, all_features):
        row_counts, success_counts = Counter(), Counter()
        for row in training:
            for node in self.path(nodes, all_features.entries(row)):
                row_counts[node.node_id] += 1
                success_counts[node.node_id] += row[LABEL]
        assert max(node.depth for node in nodes.values()) == 5
        for node_id, node in nodes.items():
            assert (node.n_rows, node.n_succeeded) == (
                row_counts[node_id],
                success_counts[node_id],
            )
            assert node.prediction == (2 * node.n_succeeded > node.n_rows)

    def test_scores_match_decision_rules(self, run, nodes, clean, all_features):
        expected = [
            (
                row[KEY],
                row["subset"],
                row[LABEL],
                *self.leaf_score(nodes, all_features, row),
            )
            for row in clean
        ]
        assert_same_rows(run(models.score_tree).collect(), expected)

    def test_saved_tree_scores_match_decision_rules(
        self, run, nodes, live, all_features
    ):
        n_features = len(all_features.names)
        expected = [
            (row[KEY], n_features, *self.leaf_score(nodes, all_features, row)[1:])
            for row in live
        ]
        assert_same_rows(run(models.score_with_saved_tree).collect(), expected)

    def test_root_split_gain_is_near_optimal(self, nodes, training, all_features):
        entries = [all_features.entries(row) for row in training]
        y_true = labels(training)
        root = nodes[1]
        goes_left = np.array(
            [[row.get(root.feature, 0) <= root.threshold] for row in entries]
        )
        root_gain = brute_force.best_split_gain(goes_left, y_true)
        # A split that isolates n rows has a gain of at most 2n, so rare terms can be skipped.
        candidate_features = FeatureLayout(training, min_df=int(root_gain / 2)).matrix(
            training
        )
        assert root_gain >= 0.8 * brute_force.best_split_gain(
            candidate_features, y_true
        )

    def test_saved_tree_scores_below_median_goals_higher(self, run, live):
        probs = run(models.score_with_saved_tree).orderBy(KEY).toPandas().probability
        goals = np.array([row["goal"] for row in live])
        assert (
            probs[goals < np.median(goals)].mean()
            > probs[goals >= np.median(goals)].mean()
        )

    def test_exported_models_return_consistent_raw_predictions(
        self, run, nodes, clean, live, all_features, optimum
    ):
        scores_df = run(models.portable_scoring_job)
        all_rows = clean + live
        leaves = [self.path(nodes, all_features.entries(row))[-1] for row in all_rows]
        assert_same_rows(
            rows(scores_df.where("model = 'tree'"), *scores_df.columns[1:7]),
            [
                (row.get("subset", "live"), row[KEY], row.get(LABEL), leaf.node_id)
                + (leaf.n_rows - leaf.n_succeeded, leaf.n_succeeded)
                for row, leaf in zip(all_rows, leaves, strict=True)
            ],
        )
        logistic_df = scores_df.where(
            "model = 'logistic' and leaf_id is null and raw_0 = -raw_1"
        )
        assert_scores(
            logistic_df.selectExpr(KEY, "1 / (1 + exp(-raw_1)) AS probability"),
            all_rows,
            optimum.probabilities(all_rows),
        )
        scored = scores_df.toPandas()
        is_tree = scored.model == "tree"
        logistic_probs = brute_force.sigmoid(scored.raw_1)
        expected = np.where(
            is_tree, scored.raw_1 / (scored.raw_0 + scored.raw_1), logistic_probs
        )
        np.testing.assert_allclose(scored.probability_1, expected, atol=1e-12)
        np.testing.assert_allclose(scored.probability_0, 1 - expected, atol=1e-12)
        assert (scored.prediction == (expected > np.where(is_tree, 0.5, 0.3))).all()

    def test_feature_importance_matches_impurity_decrease(
        self, run, nodes, all_features
    ):
        def weighted_gini(node_id: int) -> float:
            node = nodes[node_id]
            return 2 * node.n_succeeded * (1 - node.n_succeeded / node.n_rows)

        n_splits, gains = Counter(), Counter()
        for k, node in nodes.items():
            if node.feature:
                n_splits[node.feature] += 1
                gains[node.feature] += (
                    weighted_gini(k) - weighted_gini(2 * k) - weighted_gini(2 * k + 1)
                )
        expected = [
            (name, index, n_splits[name], gains[name] / gains.total())
            for index, name in enumerate(all_features.names)
        ]
        assert_same_rows(run(models.tree_feature_importance).collect(), expected)
        assert gains.most_common(1)[0][0] == "goal"

    def test_tuned_tree_beats_majority_class_baseline(self, run, training):
        results = run(models.tune_tree).orderBy("max_depth", "max_bins").toPandas()
        fit = where(training, fold="fit")
        validation = where(training, fold="validation")
        assert len(results) == 77
        assert set(zip(results.n_fit, results.n_validation)) == {
            (len(fit), len(validation))
        }
        assert list(results.index[results.is_best]) == [results.accuracy.idxmax()]
        assert results.accuracy.max() > np.mean(labels(validation) == 0)
        assert results.fit_accuracy.min() >= np.mean(labels(fit) == 0)
        assert results.groupby("max_bins").fit_accuracy.is_monotonic_increasing.all()

        saved = run(models.save_tuned_model).orderBy("max_depth", "max_bins").toPandas()
        pd.testing.assert_frame_equal(saved, results.assign(metric="accuracy"))

    def test_training_job_reports_all_four_models(
        self, spark, data_dir, run, nodes, training, held_out, all_features
    ):
        report = {row.model: row for row in run(models.train_job).collect()}
        assert set(report) == {"logistic", "logistic_tuned", "tree", "tree_tuned"}
        for name, row in report.items():
            assert (row.n_train, row.n_test) == (len(training), len(held_out))
            assert row.tp + row.fn == row.n_positive == labels(held_out).sum()
            assert row.accuracy == (row.tp + row.tn) / row.n_test
            assert row.test_error == pytest.approx(1 - row.accuracy)
            assert name == "logistic" or row.tp * row.tn > row.fp * row.fn
        y_pred = [self.leaf_score(nodes, all_features, row)[2] for row in held_out]
        assert report["tree"][4:8] == confusion_counts(
            np.array(y_pred), labels(held_out)
        )

        train_df, test_df = inputs.training_and_test(spark, data_dir)
        [best_logistic], [best_tree] = (
            run(search).where("is_best").collect()
            for search in (models.tune_logistic, models.tune_tree)
        )
        refitted_models = {
            "logistic_tuned": fit_logistic(
                train_df, best_logistic.min_df, best_logistic.penalty
            ),
            "tree_tuned": fit_tree(train_df, best_tree.max_depth, best_tree.max_bins),
        }
        scores_by_model = {
            name: score(model, test_df) for name, model in refitted_models.items()
        }
        scores_by_model["logistic"] = run(models.score_logistic).where(
            "subset = 'test'"
        )
        for name, df in scores_by_model.items():
            assert report[name][4:8] == confusion_counts(
                *np.array(rows(df, "prediction", LABEL)).T
            )
