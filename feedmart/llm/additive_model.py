"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are binned. The log odds are a sum of terms, each a lookup table over the bins of one feature or a
feature pair. The tables are trained by cyclic boosting: each round updates every term in turn with a shallow
tree fitted to that term's features only, scaled by the learning rate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, product

import numpy as np

from feedmart.llm.labelled import prior_log_odds, sigmoid

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Interaction terms use fewer bins because their tables are two-dimensional."""

    rounds: int = 120
    learning_rate: float = 0.05
    depth: int = 2
    bins: int = 128
    pairs: int = 8
    pair_bins: int = 16
    pair_rounds: int = 40


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds with one axis per feature, and the bin edges of each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a main effect per feature, then the pairwise interactions that best explain the residuals.

    Return an intercept-only model if the labels do not contain both classes.
    """
    intercept = prior_log_odds(labels)
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])

    def boost(
        terms: list[Term],
        fit_tree: Callable[[np.ndarray, np.ndarray], np.ndarray],
        rounds: int,
    ) -> None:
        cells_by_term = [term.cells(values) for term in terms]
        for _, (term, cells) in product(range(rounds), zip(terms, cells_by_term)):
            update = params.learning_rate * fit_tree(
                *_compute_gradient_histograms(term, cells, labels, log_odds)
            )
            term.table[...] += update
            log_odds[...] += update.take(cells)

    fine_edges = [_compute_bin_edges(column, params.bins) for column in values.T]
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    boost(main_effects, partial(_fit_interval_tree, params.depth), params.rounds)

    coarse_edges = [_compute_bin_edges(column, params.pair_bins) for column in values.T]
    candidates = [_init_term(pair, coarse_edges) for pair in combinations(features, 2)]
    candidates.sort(
        key=lambda term: -_interaction_strength(
            *_compute_gradient_histograms(term, term.cells(values), labels, log_odds)
        )
    )
    interactions = candidates[: params.pairs]
    boost(interactions, _fit_quadrant_tree, params.pair_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges at quantiles and in the widest gaps, each midway between adjacent observed values."""
    distinct = np.unique(column)
    quantile_indices = np.searchsorted(
        distinct,
        np.quantile(column, np.linspace(0, 1, max_bins * 3 // 4), method="lower"),
    )
    lower_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 4]
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _compute_gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the residuals (negative gradients) and curvatures (Hessians) of the logistic loss per cell."""
    probabilities = sigmoid(log_odds)
    gradient_stats = labels - probabilities, probabilities * (1 - probabilities)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in gradient_stats
    ]


def _fit_interval_tree(
    depth: int, residuals: np.ndarray, curvatures: np.ndarray
) -> np.ndarray:
    """Fit a greedy regression tree over one feature's bins and return the Newton step for each bin's leaf."""
    residual = residuals.sum()
    curvature = curvatures.sum()
    if depth and len(residuals) > 1:
        left_residual = residuals.cumsum()[:-1]
        left_curvature = curvatures.cumsum()[:-1]
        gains = _split_gain(left_residual, left_curvature) + _split_gain(
            residual - left_residual, curvature - left_curvature
        )
        if gains.max() > _split_gain(residual, curvature):
            children = slice(gains.argmax() + 1), slice(gains.argmax() + 1, None)
            return np.concatenate(
                [
                    _fit_interval_tree(depth - 1, residuals[child], curvatures[child])
                    for child in children
                ]
            )
    return np.full(len(residuals), residual / (curvature + _L2_PENALTY))


def _fit_quadrant_tree(residuals: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features.

    The splits are chosen jointly because neither may reduce the loss on its own.
    """
    residual = _sum_quadrants(residuals)
    curvature = _sum_quadrants(curvatures)
    split_row, split_col = np.unravel_index(
        _split_gain(residual, curvature).sum(0).argmax(), residuals.shape
    )
    rows, cols = np.indices(residuals.shape)
    return (residual / (curvature + _L2_PENALTY))[
        2 * (rows > split_row) + (cols > split_col), split_row, split_col
    ]


def _interaction_strength(residuals: np.ndarray, curvatures: np.ndarray) -> float:
    return float(
        _split_gain(_sum_quadrants(residuals), _sum_quadrants(curvatures)).sum(0).max()
    )


def _sum_quadrants(histogram: np.ndarray) -> np.ndarray:
    """Compute the four quadrant totals for every pair of split points using 2D prefix sums."""
    top_left = histogram.cumsum(0).cumsum(1)
    top, left = top_left[:, -1:], top_left[-1:, :]
    return np.stack(
        [
            top_left,
            top - top_left,
            left - top_left,
            top_left[-1, -1] - top - left + top_left,
        ]
    )


def _split_gain(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return residual**2 / (curvature + _L2_PENALTY)
