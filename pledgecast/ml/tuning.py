"""Grid search on a single train/validation split, reusing computation across grid points.

All stages, including the featurizer, are trained on the ``fit`` fold and evaluated by accuracy on
the ``validation`` fold. The best model is then refitted on the full training set.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pledgecast.execution import (
    cached,
    coalesce_small_partitions,
    run_in_parallel,
    staged,
)
from pledgecast.functions.numbers import checksum
from pledgecast.ml.batches import SparseRows, nest
from pledgecast.ml.features import FeatureModel, Featurizer
from pledgecast.ml.journal import SearchJournal
from pledgecast.ml.logistic import logistic_regression
from pledgecast.ml.models import (
    encode_training_data,
    fit_classifier,
    predict_with_classifiers,
)
from pledgecast.ml.tree import SparseTreeClassifier, Tree, grow_trees
from pledgecast.operators.splitting import VALIDATION_SPLIT, HashSplit
from pledgecast.schema import LABEL
from pledgecast.sources.commits import fingerprint
from pledgecast.sources.records import from_records

METRIC = "accuracy"

_IN_FIT = "in_fit"

# Per-core limit on the total number of rows cached by concurrent fits.
MAX_PARALLEL_FIT_ROWS_PER_CORE = 1_500_000

_LOGISTIC_RESULTS = (
    "grid_no int, min_df int, penalty double, n_terms int, n_fit bigint, n_validation bigint, "
    "accuracy double, is_best boolean, run_no int"
)
_TREE_RESULTS = (
    "max_depth int, max_bins int, n_features int, n_fit bigint, n_validation bigint, "
    "fit_accuracy double, accuracy double, is_best boolean"
)

# Maps each grid hyperparameter to its Spark ML Param name.
SPARK_PARAM_NAMES = {
    "min_df": "minDF",
    "penalty": "regParam",
    "max_depth": "maxDepth",
    "max_bins": "maxBins",
}

FeatureModelsByMinDf = Mapping[int, FeatureModel]
Folds = tuple[DataFrame, DataFrame]


@dataclass(frozen=True)
class LogisticGrid:
    """Parameter grid over minimum document frequency and regularization strength."""

    min_dfs: tuple[int, ...] = (55, 75, 95)
    penalties: tuple[float, ...] = (1e-7, 1e-5, 1e-3, 0.1)

    @property
    def points(self) -> list[dict]:
        """All parameter combinations in grid order, with ``min_df`` varying fastest."""
        pairs = product(self.penalties, self.min_dfs)
        return [
            {"min_df": min_df, "penalty": float(penalty)} for penalty, min_df in pairs
        ]


@dataclass(frozen=True)
class TreeGrid:
    """Parameter grid over maximum tree depth and bin count."""

    max_depths: tuple[int, ...] = tuple(range(1, 12))
    max_bins: tuple[int, ...] = (2, 10, 20, 40, 60, 80, 100)

    @property
    def points(self) -> list[dict]:
        """All parameter combinations, sorted by depth and then by bin count."""
        pairs = product(sorted(self.max_depths), sorted(self.max_bins))
        return [{"max_depth": depth, "max_bins": n_bins} for depth, n_bins in pairs]


LOGISTIC_GRID = LogisticGrid()
TREE_GRID = TreeGrid()


@dataclass(frozen=True)
class Search:
    """Grid search configuration: parameter grid, estimators, validation split and metric."""

    grid: LogisticGrid | TreeGrid
    classifier: Estimator
    folds: HashSplit = VALIDATION_SPLIT
    featurizer: Featurizer = field(default_factory=Featurizer)
    metric: str = METRIC

    def __post_init__(self):
        if self.metric != METRIC:
            raise ValueError(f"searches are rated by {METRIC}, not by {self.metric}")

    @property
    def evaluator(self) -> MulticlassClassificationEvaluator:
        """An MLlib evaluator for the configured metric."""
        return MulticlassClassificationEvaluator(labelCol=LABEL, metricName=self.metric)

    @property
    def min_dfs(self) -> list[int]:
        """The distinct minimum document frequencies used by the grid, in ascending order."""
        return sorted({self.min_df_at(point) for point in self.grid.points})

    def min_df_at(self, point: Mapping) -> int:
        """Return a grid point's minimum document frequency, defaulting to the featurizer's."""
        return point.get("min_df", self.featurizer.getOrDefault("minDF"))

    def classifier_at(self, point: Mapping) -> Estimator:
        """Return a copy of the classifier configured with a grid point's parameters."""
        stage = self.classifier
        supported = {
            key: name for key, name in SPARK_PARAM_NAMES.items() if stage.hasParam(name)
        }
        return stage.copy(
            {stage.getParam(name): point[key] for key, name in supported.items()}
        )

    def rate(self, training: DataFrame, features: FeatureModelsByMinDf) -> DataFrame:
        """Evaluate all grid points, using feature models already trained on the fit fold."""
        return self._rate(_with_folds(self, training), features)

    def fit(self, training: DataFrame) -> "TunedModel":
        """Evaluate the grid and refit the best model, computing the input and term counts once."""
        with staged(_with_folds(self, training)) as df:
            fold_models, full_models = self.featurizer.fit_nested(
                df, F.col(_IN_FIT), self.min_dfs
            )
            results = self._rate(df, fold_models)
            best = get_best_result(results).asDict()
            features = full_models[self.min_df_at(best)]
            best_classifier = self.classifier_at(best)
            persist = staged if isinstance(self.grid, TreeGrid) else cached
            model = fit_classifier(df, features, best_classifier, persist)
        return TunedModel(model, results, self)

    def _rate(self, rows: DataFrame, features: FeatureModelsByMinDf) -> DataFrame:
        if isinstance(self.grid, TreeGrid):
            return _evaluate_tree_grid(self, rows, features)
        return _evaluate_logistic_grid(self, rows, features)


@dataclass(frozen=True)
class TunedModel:
    """The refitted best model from a ``search``, with one row of ``results`` per grid point."""

    model: PipelineModel
    results: DataFrame
    search: Search

    @property
    def best(self) -> Row:
        """The result row of the best grid point."""
        return get_best_result(self.results)


def get_best_result(results: DataFrame) -> Row:
    """Return the search result flagged ``is_best``."""
    [best] = results.where("is_best").collect()
    return best


def tune_logistic(
    training: DataFrame,
    grid: LogisticGrid = LOGISTIC_GRID,
    folds: HashSplit = VALIDATION_SPLIT,
) -> TunedModel:
    """Run the same grid search as ``search_logistic`` and refit the best model."""
    return Search(grid, logistic_regression(), folds).fit(training)


def tune_tree(
    training: DataFrame, grid: TreeGrid = TREE_GRID, folds: HashSplit = VALIDATION_SPLIT
) -> TunedModel:
    """Run the same grid search as ``search_tree`` and refit the best model."""
    return Search(grid, SparseTreeClassifier(), folds).fit(training)


def search_logistic(
    training: DataFrame,
    grid: LogisticGrid = LOGISTIC_GRID,
    folds: HashSplit = VALIDATION_SPLIT,
    *,
    journal_path: str | None = None,
    budget: int | None = None,
) -> DataFrame:
    """Return the validation accuracy of each point in ``grid``. Ties go to the first point.

    If ``journal_path`` is set, the feature models are persisted and each result is checkpointed on
    completion, so a rerun on the same data fits only the remaining points. ``budget`` caps the
    number of fits in this call, for time-limited clusters; only completed points are returned.
    """
    search = Search(grid, logistic_regression(), folds)
    with staged(_with_folds(search, training)) as df:
        return _evaluate_logistic_grid(
            search, df, journal_path=journal_path, budget=budget
        )


def search_tree(
    training: DataFrame, grid: TreeGrid = TREE_GRID, folds: HashSplit = VALIDATION_SPLIT
) -> DataFrame:
    """Return the validation accuracy of each point in ``grid``. Ties go to the simplest tree.

    A shallow tree is a truncation of a deeper one, so only the deepest tree is trained for each bin
    count, and these are trained together. The 77 default points take 11 passes over the fit fold
    and one over the validation fold.
    """
    search = Search(grid, SparseTreeClassifier(), folds)
    with staged(_with_folds(search, training)) as df:
        return _evaluate_tree_grid(search, df, _fit_feature_models(search, df))


def _with_folds(search: Search, training: DataFrame) -> DataFrame:
    """Select the columns the search needs and flag the rows in the fit fold."""
    columns = dict.fromkeys([search.folds.key, LABEL, *search.featurizer.input_columns])
    return training.select(*columns, search.folds.learns().alias(_IN_FIT))


def _split_folds(rows: DataFrame) -> Folds:
    return rows.where(_IN_FIT), rows.where(~F.col(_IN_FIT))


def _fit_feature_models(search: Search, rows: DataFrame) -> FeatureModelsByMinDf:
    return search.featurizer.fit_cut_offs(rows.where(_IN_FIT), search.min_dfs)


def _evaluate_logistic_grid(
    search: Search,
    rows: DataFrame,
    features: FeatureModelsByMinDf | None = None,
    journal_path: str | None = None,
    budget: int | None = None,
) -> DataFrame:
    spark = rows.sparkSession
    points = search.grid.points
    fold_metadata = _describe_folds(search, rows)
    journal = SearchJournal(spark, journal_path, fold_metadata)
    if pending := [point for point in points if journal.result(point) is None][:budget]:
        fit_features = partial(_fit_feature_models, search, rows)
        features = features or journal.features(search.min_dfs, fit_features)
        _fit_logistic_grid(search, rows, features, pending, journal)
    results = [
        {"grid_no": grid_no, **point, **fold_metadata, **result}
        for grid_no, point in enumerate(points, start=1)
        if (result := journal.result(point))
    ]
    return from_records(spark, _mark_best(results), _LOGISTIC_RESULTS)


def _describe_folds(search: Search, rows: DataFrame) -> dict:
    """Return each fold's row count and a fingerprint of the input data and stage parameters."""
    n_fit, n_validation, data_hash = rows.agg(
        F.count_if(_IN_FIT), F.count_if(~F.col(_IN_FIT)), checksum(rows.columns)
    ).collect()[0]
    if n_fit == 0:
        raise ValueError("there are no rows to learn from")
    digest = fingerprint(
        data_hash,
        _get_stage_params(search.featurizer),
        _get_stage_params(search.classifier),
    )
    return {"n_fit": n_fit, "n_validation": n_validation, "checksum": digest}


def _get_stage_params(stage: Params) -> list[tuple]:
    return sorted(
        (param.name, value) for param, value in stage.extractParamMap().items()
    )


def _fit_logistic_grid(
    search: Search,
    rows: DataFrame,
    features: FeatureModelsByMinDf,
    points: list[dict],
    journal: SearchJournal,
) -> None:
    """Fit and record ``points`` grouped by ``min_df``, reusing one encoding where possible."""
    spark = rows.sparkSession
    parallelism = _choose_fit_parallelism(rows.where(_IN_FIT))
    groups: dict[int, list[dict]] = {}
    for point in points:
        groups.setdefault(point["min_df"], []).append(point)
    widest_model = features[min(groups)]
    with _encoded_folds(rows, widest_model) as shared:

        def fit_group(min_df: int) -> None:
            model = features[min_df]
            mask = model.mask_in(widest_model)
            with (
                _encoded_folds(rows, model)
                if mask is None
                else _masked_folds(shared, mask)
            ) as folds:
                _fit_grid_points(
                    search, folds, model.n_terms, groups[min_df], journal, parallelism
                )

        tasks = [partial(fit_group, min_df) for min_df in sorted(groups)]
        run_in_parallel(
            spark, tasks, max(1, parallelism // max(map(len, groups.values())))
        )


@contextmanager
def _encoded_folds(rows: DataFrame, features: FeatureModel) -> Iterator[Folds]:
    """Encode and cache the folds separately: each fit scans the fit fold twice before iterating."""
    fit_ctx, validation_ctx = (
        encode_training_data(df, features, cached) for df in _split_folds(rows)
    )
    with fit_ctx as fit_df, validation_ctx as validation_df:
        yield fit_df, validation_df


@contextmanager
def _masked_folds(folds: Folds, mask: np.ndarray) -> Iterator[Folds]:
    """Yield ``folds`` with the features outside ``mask`` zeroed in the fit fold.

    Zeroed features get zero coefficients, so the model scores any row as if it had been trained on
    the remaining features only.
    """
    if mask.all():
        yield folds
        return
    fit_df, validation_df = folds
    factors = mask.astype(float)
    masker = ElementwiseProduct(
        scalingVec=factors, inputCol="features", outputCol="own"
    )
    with cached(
        masker.transform(fit_df).selectExpr("own AS features", LABEL)
    ) as masked_df:
        yield masked_df, validation_df


def _choose_fit_parallelism(fit_df: DataFrame) -> int:
    """Choose enough concurrent fits to use idle cores, capped as each caches its own data copy."""
    cores = fit_df.sparkSession.sparkContext.defaultParallelism
    target_fits = math.ceil(
        4 * cores / coalesce_small_partitions(fit_df).rdd.getNumPartitions()
    )
    return max(
        1, min(target_fits, MAX_PARALLEL_FIT_ROWS_PER_CORE * cores // fit_df.count())
    )


def _fit_grid_points(
    search: Search,
    folds: Folds,
    n_terms: int,
    points: list[dict],
    journal: SearchJournal,
    parallelism: int,
) -> None:
    """Fit and record ``points`` on the same encoded ``folds``, ``parallelism`` at a time.

    All points are evaluated in one pass over the validation fold, unless the journal is persistent,
    in which case each is evaluated and checkpointed on completion.
    """
    fit_df, validation_df = folds
    train_df = coalesce_small_partitions(fit_df)

    def fit(point: dict) -> Model:
        model = search.classifier_at(point).fit(train_df)
        if journal.is_stored:
            evaluate_and_record([point], [model])
        return model

    def evaluate_and_record(completed_points: list[dict], models: list[Model]) -> None:
        accuracy_expr = F.expr(f"avg(int(prediction = {LABEL}))")
        classifiers = {index: ("vector", model) for index, model in enumerate(models)}
        predictions = predict_with_classifiers(
            validation_df.withColumnRenamed("features", "vector"), classifiers
        )
        accuracies = dict(predictions.groupBy("model").agg(accuracy_expr).collect())
        for index, point in enumerate(completed_points):
            journal.record(point, {"n_terms": n_terms, METRIC: accuracies.get(index)})

    fitted = run_in_parallel(
        train_df.sparkSession, [partial(fit, point) for point in points], parallelism
    )
    if not journal.is_stored:
        evaluate_and_record(points, fitted)


def _evaluate_tree_grid(
    search: Search, rows: DataFrame, feature_models: FeatureModelsByMinDf
) -> DataFrame:
    points = search.grid.points
    max_bins = sorted(search.grid.max_bins)
    features = feature_models[search.min_df_at(points[-1])]
    fit_df, validation_df = _split_folds(rows)
    with encode_training_data(fit_df, features) as encoded_df:
        deepest_limits = search.classifier_at(points[-1]).limits
        trees = grow_trees(
            encoded_df.withColumnRenamed(LABEL, "label"), max_bins, deepest_limits
        )
    leaf_counts = _count_leaf_labels(validation_df, features, trees)
    trees_by_bins = dict(
        zip(max_bins, zip(trees, leaf_counts, strict=True), strict=True)
    )
    results = [
        {**point, "n_features": features.n_features}
        | _compute_tree_metrics(*trees_by_bins[point["max_bins"]], point["max_depth"])
        for point in points
    ]
    return from_records(rows.sparkSession, _mark_best(results), _TREE_RESULTS)


def _count_leaf_labels(
    rows: DataFrame, features: FeatureModel, trees: list[Tree]
) -> list[list[Row]]:
    """Count rows by leaf and label for each tree.

    The two UDFs are chained so that one Python worker handles both encoding and tree traversal.
    """
    tree_splits = [tree.routes() for tree in trees]
    node_ids = [
        np.array([node.node_id for node in tree.nodes], np.int32) for tree in trees
    ]

    def find_leaves(vectors: pa.Array) -> pa.Array:
        batch = SparseRows.from_vectors(vectors)
        leaves = [
            ids[tree.leaves(batch)]
            for ids, tree in zip(node_ids, tree_splits, strict=True)
        ]
        row_indices = np.repeat(np.arange(batch.n_rows), len(tree_splits))
        return nest(batch.n_rows, row_indices, np.column_stack(leaves).ravel())

    leaves = F.arrow_udf(find_leaves, "array<int>")(features.vector(rows.sparkSession))
    leaves_df = rows.select(LABEL, F.posexplode(leaves).alias("tree_no", "node_id"))
    counts = (
        leaves_df.groupBy("tree_no", "node_id", LABEL)
        .agg(F.count("*").alias("n"))
        .collect()
    )
    return [
        [row for row in counts if row.tree_no == tree_no]
        for tree_no in range(len(trees))
    ]


def _compute_tree_metrics(tree: Tree, counts: list[Row], depth: int) -> dict:
    leaves = [node for node in tree.truncated(depth).nodes if node.is_leaf]
    n_fit = sum(leaf.n_rows for leaf in leaves)
    n_fit_correct = sum(
        max(leaf.n_succeeded, leaf.n_rows - leaf.n_succeeded) for leaf in leaves
    )
    n_validation = sum(row.n for row in counts)
    n_validation_correct = sum(
        n
        for _, node_id, label, n in counts
        if tree.ancestor(node_id, depth).prediction == label
    )
    return {
        "n_fit": n_fit,
        "n_validation": n_validation,
        "fit_accuracy": n_fit_correct / n_fit,
        METRIC: n_validation_correct / n_validation if n_validation else None,
    }


def _mark_best(results: list[dict]) -> list[dict]:
    best = max(results, key=lambda result: result[METRIC] or 0.0, default=None)
    return [{**result, "is_best": result is best} for result in results]
