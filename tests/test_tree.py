"""Tests for the sparse decision tree, using brute-force search and MLlib as references."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from pledgecast.ml.tree import (
    GrowthLimits,
    SparseTreeClassifier,
    binning,
    grow_trees,
    growing,
    histograms,
)
from pledgecast.ml.tree.binning import find_cuts
from tests.brute_force import best_split_gain
from tests.support import settings, values


def make_examples(spark, matrix, labels):
    """Build a labeled DataFrame from the matrix rows, mixing dense and sparse vectors."""
    vectors = [
        (
            Vectors.dense(row)
            if i % 3 == 0
            else Vectors.sparse(len(row), *_nonzero_entries(row))
        )
        for i, row in enumerate(np.asarray(matrix, float))
    ]
    return spark.createDataFrame(zip(vectors, map(int, labels)), ["features", "label"])


def _nonzero_entries(row):
    return np.flatnonzero(row), row[row != 0]


def group_rows_by_node(tree, matrix):
    rows_by_node = {1: np.arange(len(matrix))}
    for node in tree.nodes:
        if not node.is_leaf:
            indices = rows_by_node[node.node_id]
            left_mask = matrix[indices, node.feature_index] <= node.threshold
            rows_by_node[2 * node.node_id] = indices[left_mask]
            rows_by_node[2 * node.node_id + 1] = indices[~left_mask]
    return rows_by_node


@pytest.fixture(scope="module")
def sample():
    """Labeled data with mixed-sign, single-sign, nonzero, constant, zero and sparse features."""
    rng = np.random.default_rng(4)
    matrix = np.column_stack(
        [
            rng.integers(-6, 7, 400),
            rng.integers(1, 60, 400) * 0.5,
            -rng.integers(1, 9, 400),
            rng.choice([-1, 1], 400),
            np.full(400, 3),
            np.zeros(400),
            rng.poisson(0.15, (400, 8)) * 1.7,
        ]
    )
    signal = matrix[:, [0, 1, 2, 3, 7]] @ [0.3, -0.1, -0.3, 1, 1]
    return matrix, (signal + rng.normal(size=400) > 0).astype(int)


@pytest.fixture(scope="module")
def examples(spark, sample):
    cached_df = make_examples(spark, *sample).cache()
    yield cached_df
    cached_df.unpersist()


def test_splits_are_optimal_and_node_counts_are_exact(examples, sample):
    matrix, labels = sample
    [tree] = grow_trees(examples, [100], GrowthLimits(max_depth=6))
    rows_by_node = group_rows_by_node(tree, matrix)
    assert max(node.depth for node in tree.nodes) == 6
    for node in tree.nodes:
        indices = rows_by_node[node.node_id]
        assert (node.n_rows, node.n_succeeded) == (len(indices), labels[indices].sum())
        if node.depth < 6:
            gain = 0 if node.is_leaf else tree.worth(node)
            assert gain == pytest.approx(
                best_split_gain(matrix[indices], labels[indices]), abs=1e-9
            )
            assert node.is_leaf or gain > 0


def test_predictions_match_mllib_with_lossless_binning(examples):
    params = {
        "labelCol": "label",
        "maxDepth": 3,
        "maxBins": 100,
        "minInstancesPerNode": 5,
    }
    actual_df = (
        SparseTreeClassifier(minInfoGain=0.02, **params)
        .fit(examples)
        .transform(examples)
    )
    mllib_df = (
        DecisionTreeClassifier(minInfoGain=0.02, **params)
        .fit(examples)
        .transform(examples)
    )
    assert values(actual_df, "prediction") == values(mllib_df, "prediction")


def test_joint_training_matches_separate_training_across_partition_counts(
    spark, examples, sample
):
    joint_trees = grow_trees(examples, [2, 5, 16], GrowthLimits(max_depth=4))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        for n_bins, n_partitions, tree in zip(
            [2, 5, 16], [1, 3, 9], joint_trees, strict=True
        ):
            [single_tree] = grow_trees(
                examples.repartition(n_partitions), [n_bins], GrowthLimits(3)
            )
            assert single_tree.nodes == tree.truncated(3).nodes
            rows_by_node = group_rows_by_node(tree, sample[0])
            assert all(
                node.n_rows == len(rows_by_node[node.node_id]) for node in tree.nodes
            )


def test_cuts_respect_bin_count_and_produce_equal_frequency_bins(examples, sample):
    matrix, _ = sample
    cuts = find_cuts(examples, *matrix.shape, [2, 4, 100])

    def get_thresholds(tree_index: int, feature: int) -> np.ndarray:
        usable_mask = cuts.usable[tree_index] == np.arange(len(cuts.feature))
        return cuts.threshold[usable_mask & (cuts.feature == feature)]

    for feature, column in enumerate(matrix.T):
        distinct = np.unique(column)
        assert get_thresholds(2, feature) == pytest.approx(
            (distinct[1:] + distinct[:-1]) / 2
        )
        assert len(get_thresholds(0, feature)) == min(len(distinct) - 1, 1)
        assert len(get_thresholds(1, feature)) <= 3
    left_counts = np.array(
        [np.sum(matrix[:, 1] <= threshold) for threshold in get_thresholds(2, 1)]
    )
    for threshold, quartile in zip(get_thresholds(1, 1), [100, 200, 300], strict=True):
        n_left = np.sum(matrix[:, 1] <= threshold)
        assert abs(n_left - quartile) == np.abs(left_counts - quartile).min()


@pytest.mark.parametrize("pair", [(9999, 10000), (1.6e9, 1.6e9 + 1)])
def test_splits_between_close_values_like_mllib(spark, pair):
    train_df = make_examples(spark, [[value] for value in pair * 5], [0, 1] * 5)
    for classifier in (SparseTreeClassifier, DecisionTreeClassifier):
        scored_df = classifier(labelCol="label").fit(train_df).transform(train_df)
        assert values(scored_df, "prediction") == [0, 1] * 5


def test_epoch_seconds_use_all_bins_regardless_of_sort_limit(spark, monkeypatch):
    rng = np.random.default_rng(5)
    with_zeros = rng.integers(-200, 200, 640) * rng.integers(0, 2, 640)
    matrix = np.column_stack(
        [1.6e9 + rng.permutation(640), with_zeros, rng.integers(0, 9, 640)]
    )
    train_df = make_examples(spark, matrix, np.zeros(640))
    full_sort_cuts = find_cuts(train_df, *matrix.shape, [4, 32])
    assert list(full_sort_cuts.threshold[:31] - 1.6e9) == list(np.arange(19.5, 620, 20))
    monkeypatch.setattr(binning, "MAX_VALUES_PER_SORT", 50)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        bounded_sort_cuts = find_cuts(train_df, *matrix.shape, [4, 32])
    np.testing.assert_equal(vars(bounded_sort_cuts), vars(full_sort_cuts))


def test_probability_equals_leaf_positive_rate(examples):
    scored_df = (
        SparseTreeClassifier(labelCol="label", maxDepth=2)
        .fit(examples)
        .transform(examples)
    )
    for _, leaf_rows in scored_df.toPandas().groupby("leaf_id"):
        positive_rate = leaf_rows.label.mean()
        assert {vector[1] for vector in leaf_rows.probability} == {positive_rate}
        assert set(leaf_rows.prediction) == {float(positive_rate > 0.5)}


@pytest.mark.parametrize(
    ("matrix", "labels"),
    [
        ([[1], [2]], [1, 1]),
        ([[0], [0]], [0, 1]),
        ([[5]], [0]),
        ([[0, 0], [0, 1], [1, 0], [1, 1]], [0, 1, 1, 0]),
    ],
    ids=["one label", "no entries", "one row", "no single split helps"],
)
def test_root_is_leaf_when_no_split_has_gain(spark, matrix, labels):
    train_df = make_examples(spark, matrix, labels)
    model = SparseTreeClassifier(labelCol="label").fit(train_df)
    assert [node.n_rows for node in model.tree.nodes] == [len(labels)]
    assert set(values(model.transform(train_df), "prediction")) == {float(all(labels))}


def test_invalid_input_raises_value_error(spark, examples):
    with pytest.raises(ValueError, match="0 or 1"):
        grow_trees(make_examples(spark, [[1], [2]], [0, 2]), [32], GrowthLimits())
    with pytest.raises(ValueError, match="no rows"):
        grow_trees(examples.limit(0), [32], GrowthLimits())
    with pytest.raises(ValueError, match="2 bins"):
        grow_trees(examples, [1], GrowthLimits())
    with pytest.raises(ValueError, match="max_depth"):
        GrowthLimits(max_depth=31)


@pytest.mark.parametrize("max_cells", [20, 1000])
def test_histogram_merge_preserves_counts_across_compaction_and_flushes(
    monkeypatch, max_cells
):
    rng = np.random.default_rng(6)
    batches = [rng.integers(0, 50, 40) for _ in range(20)]
    monkeypatch.setattr(histograms, "_MIN_CELLS_TO_MERGE", 10)
    batch_histograms = [np.unique(batch, return_counts=True) for batch in batches]
    flushed_histograms = list(histograms.merge(batch_histograms, max_cells))
    assert (len(flushed_histograms) > 1) == (max_cells < 50)
    [merged] = histograms.merge(flushed_histograms)
    np.testing.assert_array_equal(merged, np.unique(batches, return_counts=True))


def test_split_search_in_bounded_slices_produces_identical_trees(examples, monkeypatch):
    bin_counts = [5, 16, 100]
    limits = GrowthLimits(max_depth=4)
    max_cells = 500
    expected_trees = grow_trees(examples, bin_counts, limits)

    class BoundedLevel(histograms.Level):
        def best_splits(self, cuts, histogram):
            if len(histogram[0]) > max_cells:
                raise MemoryError(f"{len(histogram[0])} cells at once")
            return super().best_splits(cuts, histogram)

    monkeypatch.setattr(growing, "Level", BoundedLevel)
    monkeypatch.setattr(growing, "_MAX_CELLS_PER_SLICE", max_cells, raising=False)
    for n_partitions in (1, 3):
        actual_trees = grow_trees(examples.coalesce(n_partitions), bin_counts, limits)
        assert [tree.nodes for tree in actual_trees] == [
            tree.nodes for tree in expected_trees
        ]


def test_histogram_merge_flushes_in_bounded_chunks():
    partials = (
        (np.arange(50_000) + 50_000 * i, np.ones(50_000, np.int64)) for i in range(40)
    )
    sizes = [
        len(cells)
        for cells, _ in histograms.merge(partials, growing._MAX_CELLS_PER_COUNTER)
    ]
    assert sum(sizes) == 2_000_000 and max(sizes) <= 600_000


def test_iter_blocks_yields_each_row_once_in_bounded_blocks(monkeypatch):
    monkeypatch.setattr(growing, "_ENTRIES_PER_BLOCK", 20)
    binned_rows = [{"label": i % 2, "cuts": [i] * (i % 4)} for i in range(50)]
    seen = []
    for labels, rows, cuts in growing._iter_blocks(
        pa.Table.from_pylist(binned_rows).to_batches(4)
    ):
        assert len(cuts) <= 24
        seen += [
            {"label": label, "cuts": list(cuts[rows == i])}
            for i, label in enumerate(labels)
        ]
    assert seen == binned_rows


def test_shard_count_scales_with_rows_without_changing_splits(spark, monkeypatch):
    matrix = [[1, 0, 1, 0], [0, 1, 0, 1]] * 5
    labels = [0, 1] * 5
    original_best_splits = growing._best_splits
    shard_counts = []

    def spy_best_splits(binned_df, shared, level):
        shard_counts.append(level.n_shards)
        return original_best_splits(binned_df, shared, level)

    monkeypatch.setattr(growing, "_best_splits", spy_best_splits)
    monkeypatch.setattr(growing, "_MAX_ENTRIES_PER_SHARD", 20, raising=False)
    for n_copies in (1, 3):
        single_partition_df = make_examples(
            spark, matrix * n_copies, labels * n_copies
        ).coalesce(1)
        [tree] = grow_trees(single_partition_df, [2], GrowthLimits(max_depth=1))
        actual = [
            (node.feature_index, node.n_succeeded / n_copies) for node in tree.nodes
        ]
        assert actual == [(0, 5), (None, 5), (None, 0)]
    assert shard_counts == [1, 3]
