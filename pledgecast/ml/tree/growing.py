"""Grow Gini decision trees level by level, with one Spark job per level shared by all trees.

Each task builds partial histograms of label counts per leaf and cut. These are shuffled by feature,
each reducer finds its best split per leaf, and the overall best split per leaf is collected.
Training rows are never shuffled, so a leaf that holds most of them does not cause task skew.
Python workers hold one block of rows or one histogram slice at a time, regardless of task size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pledgecast.execution import cached
from pledgecast.functions.vectors import vector_size
from pledgecast.ml.batches import SparseRows, flatten, nest, run_starts
from pledgecast.ml.tree.binning import find_cuts
from pledgecast.ml.tree.histograms import Cuts, Histogram, Level, merge
from pledgecast.ml.tree.nodes import ROOT, Node, Tree

# Node IDs double with every level and must fit in 32 bits.
MAX_DEPTH = 30

# Map tasks read blocks of about _ENTRIES_PER_BLOCK entries and flush their histogram at
# _MAX_CELLS_PER_COUNTER cells. The number of leaves per slice is capped so that a slice stays
# within _MAX_CELLS_PER_SLICE even if every leaf has counts for every cut.
_ENTRIES_PER_BLOCK = 750_000
_MAX_CELLS_PER_COUNTER = 250_000
_MAX_CELLS_PER_SLICE = 500_000

# Reducers receive serialized histograms in large batches, so the shard count must scale with rows.
_MAX_ENTRIES_PER_SHARD = 20_000_000

_BYTES_PER_CELL = 16
_CODEC = "zstd"

_BINNED_SCHEMA = "label int, cuts array<int>"
_PARTIAL_HISTOGRAM_SCHEMA = "shard int, slice bigint, n_cells bigint, cells binary"
_SPLIT_SCHEMA = (
    "leaf bigint, cut bigint, gain double, n_rows bigint, n_succeeded bigint"
)


@dataclass(frozen=True)
class GrowthLimits:
    """Stopping criteria: maximum depth, minimum rows per child and minimum Gini gain."""

    max_depth: int = 5
    min_rows: int = 1
    min_gain: float = 0.0

    def __post_init__(self):
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must lie between 0 and {MAX_DEPTH}, not {self.max_depth}"
            )


def grow_trees(
    examples: DataFrame, bin_counts: Sequence[int], limits: GrowthLimits
) -> list[Tree]:
    """Train one tree for each of ``bin_counts`` on rows with ``features`` and a 0/1 ``label``.

    ``examples`` is scanned three times, so it should be materialized or cached.
    """
    if min(bin_counts) < 2:
        raise ValueError("a feature needs at least 2 bins to be split")
    root, n_features = _root(examples)
    trees = [Tree([root]) for _ in bin_counts]
    cuts = find_cuts(examples, root.n_rows, n_features, bin_counts)
    if len(cuts.feature):
        cuts_broadcast = examples.sparkSession.sparkContext.broadcast(vars(cuts))
        with cached(_bin_features(examples, cuts_broadcast)) as binned:
            _grow_by_level(trees, binned, cuts_broadcast, limits)
        cuts_broadcast.unpersist()
    return trees


def _root(examples: DataFrame) -> tuple[Node, int]:
    label = F.col("label")
    n_rows, n_failed, n_succeeded, n_features = examples.agg(
        F.count("*"),
        F.count_if(label == 0),
        F.count_if(label == 1),
        F.max(vector_size("features")),
    ).collect()[0]
    if n_rows == 0:
        raise ValueError("there are no rows to learn from")
    if n_failed + n_succeeded != n_rows:
        raise ValueError("every label must be 0 or 1")
    return Node(ROOT, n_rows, n_succeeded), n_features


def _bin_features(examples: DataFrame, shared: Broadcast) -> DataFrame:
    """Reduce each row to its label and one cut index per entry, which is all that training needs."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = Cuts(**shared.value)
        for batch in batches:
            row_indices, cut_indices = cuts.locate(
                SparseRows.from_vectors(batch["features"])
            )
            labels = batch["label"].to_numpy().astype(np.int32)
            entries = nest(len(batch), row_indices, cut_indices.astype(np.int32))
            yield pa.record_batch({"label": labels, "cuts": entries})

    return examples.mapInArrow(bin_batches, _BINNED_SCHEMA)


def _grow_by_level(
    trees: list[Tree], located: DataFrame, shared: Broadcast, limits: GrowthLimits
) -> None:
    cuts = Cuts(**shared.value)
    parallelism = located.sparkSession.sparkContext.defaultParallelism
    n_partitions = located.rdd.getNumPartitions()
    [[entries_per_row]] = located.agg(F.avg(F.size("cuts"))).collect()
    for depth in range(limits.max_depth):
        leaves = [
            (tree, node)
            for tree in trees
            for node in tree.nodes
            if node.depth == depth and node.impurity > 0
        ]
        if not leaves:
            return
        n_slices = math.ceil(2 * len(leaves) * len(cuts.feature) / _MAX_CELLS_PER_SLICE)
        n_entries = entries_per_row * sum(node.n_rows for _, node in leaves)
        min_shards = math.ceil(n_entries / _MAX_ENTRIES_PER_SHARD)
        n_shards = max(min_shards, min(n_partitions, max(parallelism, n_slices)))
        level = _build_level(trees, leaves, cuts, n_shards, limits.min_rows)
        for split in _best_splits(located, shared, level):
            if split.gain >= limits.min_gain:
                _apply_split(*leaves[split.leaf], cuts, split)


def _build_level(
    trees: list[Tree],
    leaves: list[tuple[Tree, Node]],
    cuts: Cuts,
    n_shards: int,
    min_rows: int,
) -> Level:
    leaf_to_index = {leaf: i for i, leaf in enumerate(leaves)}
    leaf_indices = [
        np.array([leaf_to_index.get((tree, node), -1) for node in tree.nodes])
        for tree in trees
    ]
    cells_per_leaf = 2 * int(np.bincount(cuts.feature % n_shards).max())
    return Level(
        routes=[tree.routes() for tree in trees],
        leaf_no=leaf_indices,
        n_rows=np.array([node.n_rows for _, node in leaves]),
        n_succeeded=np.array([node.n_succeeded for _, node in leaves]),
        n_shards=n_shards,
        leaves_per_slice=max(1, _MAX_CELLS_PER_SLICE // cells_per_leaf),
        min_rows=min_rows,
    )


def _best_splits(located: DataFrame, shared: Broadcast, level: Level) -> list[Row]:
    """Collect the best split of each splittable leaf: one row per leaf, regardless of data size."""

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cuts = Cuts(**shared.value)
        histograms = (
            hist
            for block in _iter_blocks(batches)
            for hist in level.count(cuts, *block)
        )
        for cells, counts in merge(histograms, _MAX_CELLS_PER_COUNTER):
            yield _serialize_histograms(*level.places(cuts, cells), cells, counts)

    def find_candidate_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cuts = Cuts(**shared.value)
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, partials in groupby(rows, lambda row: row["slice"].as_py()):
            for slice_histogram in merge(map(_deserialize_histogram, partials)):
                yield pa.record_batch(level.best_splits(cuts, slice_histogram))

    candidates = (
        located.mapInArrow(build_partial_histograms, _PARTIAL_HISTOGRAM_SCHEMA)
        .repartitionById(level.n_shards, "shard")
        .sortWithinPartitions("slice")
        .mapInArrow(find_candidate_splits, _SPLIT_SCHEMA)
    )
    best_split = F.expr("max_by(struct(*), struct(gain, -cut))").alias("winner")
    return [row.winner for row in candidates.groupBy("leaf").agg(best_split).collect()]


def _apply_split(tree: Tree, leaf: Node, cuts: Cuts, split: Row) -> None:
    threshold = float(cuts.threshold[split.cut])
    nonzero_side = (split.n_rows, split.n_succeeded)
    zero_side = (leaf.n_rows - split.n_rows, leaf.n_succeeded - split.n_succeeded)
    tree.split(
        leaf,
        int(cuts.feature[split.cut]),
        threshold,
        zero_side if threshold >= 0 else nonzero_side,
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Combine batches into blocks, yielding the labels and each entry's row and cut index."""
    batches = iter(batches)
    for first_batch in batches:
        buffered, n_entries = [first_batch], len(first_batch["cuts"].values)
        while (
            n_entries < _ENTRIES_PER_BLOCK
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            n_entries += max(len(batch["cuts"].values), len(batch))
        labels, entries = (
            col.combine_chunks() for col in pa.Table.from_batches(buffered).columns
        )
        row_indices, cut_indices = flatten(entries)
        yield labels.to_numpy(), row_indices, cut_indices.to_numpy()


def _serialize_histograms(
    shards: np.ndarray, slices: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Serialize histograms as one compressed shuffle row per slice instead of one row per cell.

    Counts and delta-encoded cell IDs are small, so they compress well grouped by byte position.
    """
    starts = run_starts(slices)
    deltas = np.diff(cells, prepend=0)
    deltas[starts] = cells[starts]
    chunks = np.split(np.column_stack([deltas, counts]).view(np.uint8), starts[1:])
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int32),
            "slice": slices[starts],
            "n_cells": np.diff(starts, append=len(cells)),
            "cells": [
                pa.compress(chunk.T.tobytes(), _CODEC, asbytes=True) for chunk in chunks
            ],
        }
    )


def _deserialize_histogram(row: pa.StructScalar) -> Histogram:
    """Decode the cells and counts from one row produced by ``_serialize_histograms``."""
    size = row["n_cells"].as_py() * _BYTES_PER_CELL
    byte_planes = np.frombuffer(
        pa.decompress(row["cells"].as_buffer(), size, _CODEC), np.uint8
    )
    deltas, counts = byte_planes.reshape(_BYTES_PER_CELL, -1).T.copy().view(np.int64).T
    return np.cumsum(deltas), counts
