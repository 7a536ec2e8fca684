"""Bin packing of a length histogram by linear grouping (Fernandez de la Vega and Lueker, 1981).

The planner works on counts of lengths and layouts, never on individual pieces, so its time and
memory depend on the sequence length and not on the size of the corpus.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

import numpy as np

# The (length, count) pairs of the pieces in one sequence, longest first.
Layout = tuple[tuple[int, int], ...]

_TOLERANCE = 1e-7
_RELATIVE_GAP = 1e-4
_MAX_PRICINGS = 400


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    n_groups: int = 192,
    small_fraction: float = 0.2,
) -> Counter[Layout]:
    """Return the number of sequences per layout that pack exactly the pieces in ``histogram``.

    Lengths above ``small_fraction`` of the capacity are rounded up within ``n_groups`` groups of
    equal cardinality. A linear program chooses configurations of the rounded sizes, which are then
    replaced with actual lengths. Small pieces, and the few left over from rounding down the
    fractional solution, are added by best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    unassigned = +Counter(histogram)
    large = {
        n: count
        for n, count in unassigned.items()
        if small_fraction * capacity < n < capacity
    }
    layouts: Counter[Layout] = Counter()
    for sizes, n_sequences in optimal_configurations(
        round_up_lengths(large, n_groups), capacity
    ):
        layouts.update(_fill_configuration(sizes, n_sequences, large))
    for layout, n_sequences in layouts.items():
        unassigned.subtract(
            {length: repeats * n_sequences for length, repeats in layout}
        )
    return best_fit(layouts, +unassigned, capacity)


def round_up_lengths(histogram: Mapping[int, int], n_groups: int) -> Counter[int]:
    """Split pieces, longest first, into equal-sized groups and round up to each group's maximum.

    Lengths stay exact if there are at most ``n_groups`` distinct values.
    """
    if len(histogram) <= n_groups:
        return Counter(histogram)
    total = sum(histogram.values())
    group_size = math.ceil(total / n_groups)
    lengths = sorted(histogram, reverse=True)
    cumulative_counts = list(accumulate(histogram[length] for length in lengths))
    rounded: Counter[int] = Counter()
    for start in range(0, total, group_size):
        rounded[lengths[bisect_right(cumulative_counts, start)]] += min(
            group_size, total - start
        )
    return rounded


def optimal_configurations(
    demands: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the LP relaxation and return (sizes, sequence count) pairs, with counts rounded down.

    Uses the revised simplex method with Gilmore and Gomory's column generation. It starts from
    one size per sequence and stays feasible, so stopping before the optimum drops no pieces.
    """
    if not demands:
        return []
    sizes = np.array(sorted(demands))
    demand_vector = np.array([demands[size] for size in sizes], float)
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_MAX_PRICINGS):
        columns = _best_columns(sizes, basis_inverse.sum(axis=0), capacity)
        if (columns @ basis_inverse.sum(axis=0)).max() <= 1 + _RELATIVE_GAP:
            break
        for _ in sizes:
            gains = columns @ basis_inverse.sum(axis=0) - 1
            if gains.max() <= _RELATIVE_GAP:
                break
            entering = columns[gains.argmax()]
            basis[_pivot(basis_inverse, entering, demand_vector)] = entering
    counts = (
        np.floor(basis_inverse @ demand_vector + _TOLERANCE).astype(np.int64).tolist()
    )
    configs = [
        (np.repeat(sizes, row)[::-1].tolist(), n)
        for row, n in zip(basis, counts)
        if n > 0
    ]
    return sorted(configs, reverse=True)


def best_fit(
    layouts: Mapping[Layout, int], histogram: Mapping[int, int], capacity: int
) -> Counter[Layout]:
    """Add each piece, longest first, to the fullest sequence it fits in, or else to a new one."""
    by_space: dict[int, Counter[Layout]] = {
        capacity: Counter({(): sum(histogram.values())})
    }
    for layout, n_sequences in layouts.items():
        free_space = capacity - sum(length * repeats for length, repeats in layout)
        by_space.setdefault(free_space, Counter())[layout] += n_sequences
    free_spaces = sorted(by_space)

    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            layout, n_available = by_space[free_space].popitem()
            repeats = min(free_space // length, count)
            n_filled = min(n_available, count // repeats)
            count -= n_filled * repeats
            if n_filled < n_available:
                by_space[free_space][layout] = n_available - n_filled
            elif not by_space[free_space]:
                del by_space[free_space]
                free_spaces.remove(free_space)
            if (free_space := free_space - repeats * length) not in by_space:
                insort(free_spaces, free_space)
            new_layout = _to_layout(Counter(dict(layout)) + Counter({length: repeats}))
            by_space.setdefault(free_space, Counter())[new_layout] += n_filled
    return Counter(
        {key: n for counts in by_space.values() for key, n in counts.items() if key}
    )


def _fill_configuration(
    sizes: list[int], n_sequences: int, pool: dict[int, int]
) -> Counter[Layout]:
    """Fill a configuration's slots with actual lengths, removing them from ``pool`` in place.

    Each slot gets the longest piece that fits, including any space unused by earlier slots.
    This recovers most of the capacity lost to rounding up.
    """
    partial_layouts: list[tuple[list[int], int]] = [([], n_sequences)]
    for reserved in accumulate(sizes):
        next_layouts = []
        for lengths, n in partial_layouts:
            space = reserved - sum(lengths)
            while n and (
                length := next(
                    (size for size in range(space, 0, -1) if pool.get(size)), 0
                )
            ):
                n_assigned = min(n, pool[length])
                next_layouts.append(([*lengths, length], n_assigned))
                pool[length] -= n_assigned
                n -= n_assigned
            if n:
                next_layouts.append((lengths, n))
        partial_layouts = next_layouts
    layouts: Counter[Layout] = Counter()
    for lengths, n in partial_layouts:
        layouts[_to_layout(Counter(lengths))] += n
    return layouts


def _best_columns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size.

    Each capacity depends only on capacities smaller by at least the minimum size, so the table is
    filled in vectorised blocks of that size.
    """
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    best_item = np.full(capacity + 1, -1)
    for start in range(sizes[0], capacity - sizes[0] + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity - sizes[0] + 1))
        # A negative capacity wraps around to the -inf half of the table, marking it infeasible.
        candidates = best_value[capacities[:, None] - sizes] + dual_prices
        best_value[capacities] = candidates.max(axis=1).clip(min=0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidates.argmax(axis=1), -1
        )
    columns = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(best_item[capacities] >= 0)):
        added_items = best_item[capacities[unfilled]]
        columns[unfilled, added_items] += 1
        capacities[unfilled] -= sizes[added_items]
    return columns


def _pivot(
    basis_inverse: np.ndarray, entering: np.ndarray, demand_vector: np.ndarray
) -> int:
    """Update the basis inverse in place for an entering column and return the leaving index."""
    direction = basis_inverse @ entering
    blocking = np.flatnonzero(direction > _TOLERANCE)
    ratios = ((basis_inverse @ demand_vector)[blocking] + _TOLERANCE) / direction[
        blocking
    ]
    leaving = blocking[ratios.argmin()]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    basis_inverse -= np.outer(direction, pivot_row)
    basis_inverse[leaving] = pivot_row
    return leaving


def _to_layout(length_counts: Counter[int]) -> Layout:
    return tuple(sorted(length_counts.items(), reverse=True))
