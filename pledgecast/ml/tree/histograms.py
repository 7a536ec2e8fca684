"""NumPy routines that tasks run for one level of histogram-based tree training.

A *cut* is a candidate split: a feature and a threshold. Its *outer side* is the side that does not
contain zero. Only outer sides are counted; the other side is derived by subtracting from the node
total. The cost is therefore proportional to the non-zero entries, regardless of the feature count.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from pledgecast.ml.batches import SparseRows, run_starts, sum_by_key

Histogram = tuple[np.ndarray, np.ndarray]

_MIN_CELLS_TO_MERGE = 250_000


@dataclass(frozen=True)
class SplitArrays:
    """A tree's splits by node index. ``left`` is -1 for a leaf; the right child is ``left + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    def leaves(self, batch: SparseRows) -> np.ndarray:
        """Return the node index of the leaf that each row reaches."""
        position = np.zeros(batch.n_rows, np.int64)
        active = np.arange(batch.n_rows)
        while (active := active[self.left[position[active]] >= 0]).size:
            node = position[active]
            goes_right = batch.lookup(active, self.feature[node]) > self.threshold[node]
            position[active] = self.left[node] + goes_right
        return position


@dataclass(frozen=True)
class Cuts:
    """Candidate splits for all trees, sorted by feature and threshold.

    ``usable[t, c]`` is the nearest cut from c towards zero that tree t may split on, or -1.
    """

    feature: np.ndarray
    threshold: np.ndarray
    usable: np.ndarray

    def locate(self, batch: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Bin a batch, returning the row and outermost cut of each entry on a cut's outer side."""
        # NumPy sorts complex numbers by real, then imaginary part, so they act as a composite key.
        insertion_index = np.searchsorted(
            self.feature + 1j * self.threshold, batch.indices + 1j * batch.values
        )
        cut = np.clip(insertion_index - (batch.values > 0), 0, len(self.feature) - 1)
        threshold = self.threshold[cut]
        is_outer = (batch.values > threshold) == (threshold >= 0)
        mask = is_outer & (self.feature[cut] == batch.indices)
        return batch.rows[mask], cut[mask]

    def stand_ins(
        self, n_rows: int, row_indices: np.ndarray, cut: np.ndarray
    ) -> SparseRows:
        """Rebuild vectors from ``locate`` output that split like the originals at every cut."""
        threshold = self.threshold[cut]
        values = np.where(threshold >= 0, np.nextafter(threshold, np.inf), threshold)
        return SparseRows(n_rows, row_indices, self.feature[cut], values)


@dataclass(frozen=True)
class Level:
    """The leaves that can still be split, indexed from 0 across all trees.

    ``leaf_no[t]`` maps each node index of tree t to its leaf index, or -1. A histogram cell is an
    integer key that packs shard, leaf, cut and label, from most to least significant. All cells of
    a feature belong to one shard. A *slice* is a shard's cells for ``leaves_per_slice`` consecutive
    leaves, and each slice can be searched independently.
    """

    routes: list[SplitArrays]
    leaf_no: list[np.ndarray]
    n_rows: np.ndarray
    n_succeeded: np.ndarray
    n_shards: int
    leaves_per_slice: int
    min_rows: int

    def count(
        self, cuts: Cuts, labels: np.ndarray, row_indices: np.ndarray, cut: np.ndarray
    ) -> Iterator[Histogram]:
        """Yield one histogram per tree for a labelled batch, given each entry's row and cut."""
        batch = cuts.stand_ins(len(labels), row_indices, cut)
        offset = (
            batch.indices % self.n_shards * self.shard_width(cuts) + labels[row_indices]
        )
        for splits, leaf_no, usable in zip(
            self.routes, self.leaf_no, cuts.usable, strict=True
        ):
            leaf = leaf_no[splits.leaves(batch)][row_indices]
            tree_cut = usable[cut]
            cell = offset + (leaf * len(cuts.feature) + tree_cut) * 2
            yield np.unique(cell[(leaf >= 0) & (tree_cut >= 0)], return_counts=True)

    def shard_width(self, cuts: Cuts) -> np.int64:
        """Return the size of each shard's cell key range."""
        return np.int64(len(self.n_rows)) * len(cuts.feature) * 2

    def places(self, cuts: Cuts, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and the globally unique slice id of each cell."""
        shards, leaf = np.divmod(cells // (len(cuts.feature) * 2), len(self.n_rows))
        return shards, shards * len(self.n_rows) + leaf // self.leaves_per_slice

    def best_splits(self, cuts: Cuts, histogram: Histogram) -> dict[str, np.ndarray]:
        """Find each leaf's highest-gain cut within one slice. Ties go to the first cut."""
        leaf, cut, n_rows, n_succeeded = self._outer_sides(cuts, histogram)

        # The Gini gain is 2 * residual**2 / (outer rows * inner rows), where the residual is the
        # outer side's observed successes minus those expected at the leaf's success rate.
        total = self.n_rows[leaf].astype(float)
        residual = (
            n_succeeded * total - n_rows * self.n_succeeded[leaf].astype(float)
        ) / total
        gain = 2 * residual**2 / (n_rows * np.maximum(total - n_rows, 1))
        gain[np.minimum(n_rows, total - n_rows) < self.min_rows] = 0

        max_gain = np.zeros(len(self.n_rows))
        np.maximum.at(max_gain, leaf, gain)
        tied = np.flatnonzero((gain == max_gain[leaf]) & (gain > 0))
        best = tied[run_starts(leaf[tied])]
        candidates = dict(
            leaf=leaf, cut=cut, gain=gain, n_rows=n_rows, n_succeeded=n_succeeded
        )
        return {name: values[best] for name, values in candidates.items()}

    def _outer_sides(self, cuts: Cuts, histogram: Histogram) -> tuple[np.ndarray, ...]:
        """Return each observed (leaf, cut) pair with its outer-side row and success counts."""
        cells, counts = histogram
        leaf_and_cut, label = np.divmod(cells % self.shard_width(cuts), 2)
        starts = run_starts(leaf_and_cut)
        leaf, cut = np.divmod(leaf_and_cut[starts], len(cuts.feature))

        above_zero = cuts.threshold[cut] >= 0
        group_key = (leaf << 32 | cuts.feature[cut]) * 2 + above_zero
        n_rows = _tail_sums(np.add.reduceat(counts, starts), group_key, above_zero)
        n_succeeded = _tail_sums(
            np.add.reduceat(counts * label, starts), group_key, above_zero
        )
        return leaf, cut, n_rows, n_succeeded


def merge(
    histograms: Iterable[Histogram], max_cells: float = math.inf
) -> Iterator[Histogram]:
    """Merge histograms incrementally, flushing the partial sum when it exceeds ``max_cells``."""
    empty = (np.zeros(0, np.int64),) * 2
    total, buffer, n_buffered = empty, [], 0
    for histogram in histograms:
        buffer.append(histogram)
        n_buffered += len(histogram[0])
        if n_buffered > max(len(total[0]), _MIN_CELLS_TO_MERGE):
            total = _merge_histograms([total, *buffer])
            buffer = []
            n_buffered = 0
            if len(total[0]) > max_cells:
                yield total
                total = empty
    if n_buffered or len(total[0]):
        yield _merge_histograms([total, *buffer])


def _merge_histograms(histograms: list[Histogram]) -> Histogram:
    return sum_by_key(*map(np.concatenate, zip(*histograms, strict=True)))


def _tail_sums(
    counts: np.ndarray, group_key: np.ndarray, above_zero: np.ndarray
) -> np.ndarray:
    """Compute cumulative counts within each group, from the outermost cut towards zero."""
    starts = run_starts(group_key)
    lengths = np.diff(starts, append=len(group_key))
    prefix_sums = np.concatenate([[0], np.cumsum(counts)])
    from_start = prefix_sums[1:] - np.repeat(prefix_sums[starts], lengths)
    to_end = np.repeat(prefix_sums[starts + lengths], lengths) - prefix_sums[:-1]
    return np.where(above_zero, to_end, from_start)
