"""Balanced, array-backed kd-trees for low-dimensional points."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Node i splits axes[i] at cuts[i], with children 2i + 1 and 2i + 2. Leaf j has bounding box low[j] to high[j]."""

    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.cuts).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.cuts)

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return each point's squared distance to each leaf's bounding box, a lower bound for all points in the leaf."""
        total = np.zeros((len(points), len(self.low)))
        for values, low, high in zip(points.T[:, :, None], self.low.T, self.high.T):
            total += (np.clip(values, low, high) - values) ** 2
        return total


def build_kd_tree(points: np.ndarray, depth: int) -> tuple[KdTree, list[np.ndarray]]:
    """Split `depth` times at the median of the highest-variance axis. Return the tree and each leaf's row indices.

    Identical points may be split across leaves to keep the tree balanced. Requires at least 2 ** depth points.
    """
    unbounded = np.full(points.shape[1], np.inf)
    axes = []
    splits = []
    level = [(np.arange(len(points)), -unbounded, unbounded)]
    for _ in range(depth):
        children = []
        for rows, low, high in level:
            axis = points[rows].var(0).argmax()
            left, right = np.array_split(
                rows[np.argsort(points[rows, axis], kind="stable")], 2
            )
            axes.append(axis)
            splits.append(points[right[0], axis])
            axis_mask = np.arange(len(low)) == axis
            children += (left, low, np.where(axis_mask, splits[-1], high)), (
                right,
                np.where(axis_mask, splits[-1], low),
                high,
            )
        level = children
    leaf_rows, low, high = zip(*level)
    return KdTree(
        np.array(axes, np.int64), np.array(splits), np.array(low), np.array(high)
    ), list(leaf_rows)


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which no leaf holds more than leaf_size points."""
    return (max(num_points - 1, 0) // leaf_size).bit_length()
