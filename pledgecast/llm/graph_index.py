"""A flat proximity graph index with range search, over the unit vectors of one bounded shard.

The pruning rule and greedy search follow Vamana (Subramanya et al., 2019).
"""

from collections.abc import Iterator

import numpy as np

from pledgecast.llm.arrays import expand_ranges, run_starts, slice_by_weight

_LLOYD_STEPS = 8
_ROWS_PER_MEDOID = 64
_QUERIES_PER_BLOCK = 512
_EDGES_PER_STEP = 1 << 12
_ROUGH_MARGIN = 1e-4


def spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Cluster unit vectors deterministically and return up to ``k`` unit-length centroids."""
    initial_idx = np.random.default_rng(0).permutation(len(vectors))[:k]
    centroids = vectors[initial_idx]
    for _ in range(_LLOYD_STEPS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (assignments == np.arange(len(centroids))[:, None]) @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def robust_prune(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to ``degree`` outgoing edges per node, returned as rows of sources and targets.

    A node's candidates are its nearest neighbours plus some random long-range ones. It repeatedly
    selects the closest candidate and prunes those that are ``alpha`` times closer to that candidate
    than to the node itself, so that its edges point in different directions.
    """
    n = len(vectors)
    squared_distances = np.maximum(2 - 2 * (vectors @ vectors.T), 0)
    nodes = np.arange(n)[:, None]
    nearest = np.argpartition(squared_distances, min(2 * degree, n - 1), axis=1)[
        :, : 2 * degree + 1
    ]
    candidates = np.hstack(
        [nearest, np.random.default_rng(0).integers(n, size=(n, degree))]
    )
    candidate_distances = np.where(
        candidates == nodes, np.inf, squared_distances[nodes, candidates]
    )
    edges = []
    for _ in range(degree):
        closest = candidate_distances.argmin(axis=1, keepdims=True)
        selected = candidates[nodes, closest]
        edges.append(
            np.hstack([nodes, selected])[
                np.isfinite(candidate_distances[nodes, closest]).ravel()
            ]
        )
        occluded = (
            alpha**2 * squared_distances[selected, candidates] < candidate_distances
        )
        candidate_distances[occluded | (candidates == selected)] = np.inf
    return np.concatenate(edges).T


class ProximityGraph:
    """A graph index over unit vectors that uses cluster medoids as search entry points."""

    def __init__(self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        self._vectors = vectors
        self._rough_vectors = vectors.astype(np.float32)
        self._targets = targets[np.argsort(sources, kind="stable")]
        self._degrees = np.bincount(sources, minlength=len(vectors))
        self._first_edges = np.cumsum(self._degrees) - self._degrees
        centroids = spherical_kmeans(vectors, 1 + len(vectors) // _ROWS_PER_MEDOID)
        self._medoids = np.unique((centroids @ vectors.T).argmax(axis=1))

    def range_search(
        self, queries: np.ndarray, query_nodes: np.ndarray, threshold: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of query rows and nodes with cosine similarity of at least ``threshold``.

        Each search starts at the medoids, and at the query's own node unless that is -1. It keeps
        expanding the closest candidate until ``beam`` visited nodes are all closer. Nodes within
        range are always expanded, regardless of the beam width. Traversal uses single precision
        with a tolerance, and hits are verified in double precision.
        """
        for start in range(0, len(queries), _QUERIES_PER_BLOCK):
            block = slice(start, start + _QUERIES_PER_BLOCK)
            queries_f32 = queries[block].astype(np.float32)
            hit_mask = self._search(
                queries_f32, query_nodes[block], threshold - _ROUGH_MARGIN, beam
            )
            rows = np.flatnonzero(hit_mask.any(axis=1))
            nodes = np.flatnonzero(hit_mask.any(axis=0))
            meets_threshold = (
                queries[start + rows] @ self._vectors[nodes].T >= threshold
            )
            row_idx, node_idx = np.nonzero(
                hit_mask[np.ix_(rows, nodes)] & meets_threshold
            )
            yield start + rows[row_idx], nodes[node_idx]

    def _search(self, queries, query_nodes, threshold, beam) -> np.ndarray:
        shape = (len(queries), len(self._vectors))
        all_rows = np.arange(len(queries))
        seen = np.zeros(shape, bool).ravel()
        in_range = np.zeros(shape, bool)
        frontier_scores = np.full(shape, -np.inf, np.float32)
        beam_scores = np.full((len(queries), beam), -np.inf, np.float32)

        def score_candidates(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            flat_idx = rows * shape[1] + nodes
            flat_idx = np.sort(flat_idx[~seen[flat_idx]])
            flat_idx = flat_idx[run_starts(flat_idx)]
            rows, nodes = np.divmod(flat_idx, shape[1])
            pairs = queries.take(rows, axis=0), self._rough_vectors.take(nodes, axis=0)
            similarities = np.einsum("ij,ij->i", *pairs)
            is_hit = similarities >= threshold
            seen[flat_idx] = in_range[rows[is_hit], nodes[is_hit]] = True
            frontier_scores.ravel()[flat_idx] = np.where(is_hit, -np.inf, similarities)
            return np.stack([rows[is_hit], nodes[is_hit]])

        entry_points = np.column_stack(
            [np.tile(self._medoids, (len(queries), 1)), query_nodes]
        )
        hits = [
            score_candidates(
                np.nonzero(entry_points >= 0)[0], entry_points[entry_points >= 0]
            )
        ]
        while True:
            closest = frontier_scores.argmax(axis=1)
            worst = beam_scores.argmin(axis=1)
            active_rows = np.flatnonzero(
                frontier_scores[all_rows, closest] > beam_scores[all_rows, worst]
            )
            beam_scores[active_rows, worst[active_rows]] = frontier_scores[
                active_rows, closest[active_rows]
            ]
            frontier_scores[active_rows, closest[active_rows]] = -np.inf
            rows, nodes = np.hstack(
                [*hits, np.stack([active_rows, closest[active_rows]])]
            )
            if not len(rows):
                return in_range
            hits = [score_candidates(*edges) for edges in self._neighbours(rows, nodes)]

    def _neighbours(self, rows, nodes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        degrees = self._degrees[nodes]
        for batch in slice_by_weight(degrees, _EDGES_PER_STEP):
            edges = expand_ranges(self._first_edges[nodes[batch]], degrees[batch])
            yield np.repeat(rows[batch], degrees[batch]), self._targets[edges]
