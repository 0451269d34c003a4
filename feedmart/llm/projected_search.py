"""Nearest neighbour search in one block of vectors, using low-dimensional stable projections (Sun et al., 2014).

Under m Gaussian projections, a squared distance is scaled by a chi-square variable with m degrees of freedom.
The search visits points in order of projected distance and verifies them against the original vectors. It
terminates early once the next point's projected distance exceeds a chi-square quantile times the k-th best true
distance (both squared). Any better point would already have been visited, with that quantile's probability.

Inner product search is reduced to Euclidean search by adding a coordinate that maps all vectors onto the same
sphere, and scaling each query to that sphere.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np

from feedmart.llm.kd_tree import build_kd_tree, compute_tree_depth

NO_ID = np.iinfo(np.int64).max
_LEAF_SIZE = 64


class Projection:
    """Gaussian random projection for vectors with `width` components and an L2 norm of at most `radius`."""

    def __init__(
        self, width: int, radius: float, dimensions: int, confidence: float, seed: int
    ):
        self.width, self.radius = width, radius
        self._matrix = np.random.default_rng(seed).standard_normal(
            (width + 1, dimensions)
        )
        self._stretch = chi_square_quantile(confidence, dimensions)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))
        return np.column_stack([scaled, extra_coordinate]) @ self._matrix

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self._matrix[:-1]
        )

    def reach(self, query_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return, for each score bound, the squared projected distance beyond which vectors are pruned."""
        return self._stretch * (
            np.maximum(2 - 2 * scores / (query_norms * self.radius), 0) + 1e-12
        )


class BlockSearch:
    """Tracks each query's running top-k `scores` and `ids`, best first, and the number of vectors `verified`."""

    def __init__(
        self,
        projection: Projection,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        """`min_scores` holds a lower bound on each query's k-th best score from other blocks, or -inf if unknown."""
        self._projection = projection
        self._query_ids = query_ids
        self._queries = queries
        self._lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.repeat(min_scores[:, None], k, 1)
        self.ids = np.full(self.scores.shape, NO_ID)
        self.verified = 0

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Build a kd-tree over the vectors and probe its leaves for each query, nearest first.

        Queries are batched in rounds of 1, 2, 4, ... leaves, so each leaf is verified against all queries probing
        it in that round with a single matrix multiplication.
        """
        tree, leaf_rows = build_kd_tree(
            self._projection.of_vectors(vectors),
            compute_tree_depth(len(ids), _LEAF_SIZE),
        )
        distances = tree.squared_distances(self._projection.of_queries(self._queries))
        probe_rounds = np.log2(distances.argsort(1).argsort(1) + 1).astype(np.int8)
        for round_idx in range(len(leaf_rows).bit_length()):
            for leaf, rows in enumerate(leaf_rows):
                scheduled = np.flatnonzero(probe_rounds[:, leaf] == round_idx)
                query_indices = scheduled[
                    distances[scheduled, leaf]
                    <= self._projection.reach(
                        self._lengths[scheduled], self.scores[scheduled, -1]
                    )
                ]
                if len(query_indices):
                    self._verify(query_indices, ids[rows], vectors[rows])

    def _verify(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        self.verified += len(query_indices) * len(ids)
        tolerance = 1e-12 * self._lengths[query_indices] * self._projection.radius
        is_candidate = (
            self._queries[query_indices] @ vectors.T
            >= (self.scores[query_indices, -1] - tolerance)[:, None]
        )
        is_candidate &= self._query_ids[query_indices, None] != ids
        has_candidates = is_candidate.any(1)
        query_indices = query_indices[has_candidates]
        is_candidate = is_candidate[has_candidates]
        rows, columns = np.nonzero(is_candidate)
        # Rounding in a matrix product depends on position. Sum left to right so identical vectors tie exactly.
        exact_scores = np.full(is_candidate.shape, -np.inf)
        exact_scores[rows, columns] = np.cumsum(
            self._queries[query_indices[rows]] * vectors[columns], 1
        )[:, -1]
        merged_scores = np.hstack([self.scores[query_indices], exact_scores])
        merged_ids = np.hstack(
            [self.ids[query_indices], np.where(is_candidate, ids, NO_ID)]
        )
        top_k = np.lexsort((merged_ids, -merged_scores))[:, : self.scores.shape[1]]
        self.scores[query_indices], self.ids[query_indices] = (
            np.take_along_axis(values, top_k, 1)
            for values in (merged_scores, merged_ids)
        )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) at `probability`, rounded up to a multiple of 0.001."""

    def cdf(thousandths: int) -> float:
        shape = degrees_of_freedom / 2
        half_x = max(thousandths, 1) / 2000
        return sum(
            math.exp(
                (shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1)
            )
            for n in range(1000)
        )

    return bisect_left(range(1_000_000), probability, key=cdf) / 1000
