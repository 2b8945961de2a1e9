"""Cumulative-link ordinal regression on sparse binary features.

A row's score is the sum of its feature weights, and P(grade <= k) = sigmoid(threshold[k] - score).
Weights are shared across grades, and thresholds are in ascending order.
"""

from dataclasses import dataclass

import numpy as np

L1_PENALTY = 1.0
RELAXATION_FACTOR = 0.05
NUM_FITS = 2
TOLERANCE = 1e-5
NEW_FEATURES_PER_SWEEP = 8


@dataclass(frozen=True)
class OrdinalModel:
    """Sorted ``features``, their weights, and one threshold per pair of adjacent ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def score(self, features: np.ndarray) -> float:
        """Return the score of one row, given its distinct features."""
        indices = self.features.searchsorted(features)
        in_bounds = indices < len(self.features)
        indices = indices[in_bounds]
        return float(
            self.weights[indices[self.features[indices] == features[in_bounds]]].sum()
        )


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Fit a relaxed lasso using coordinate descent with Newton steps.

    A feature's L1 penalty scales with the square root of its frequency, as spurious correlations
    do. The selected features are then refitted with a reduced penalty, so that a rare but
    predictive word gets its full weight. Each fit is convex and stops when the loss converges.
    """
    unique_grades, level = np.unique(grades, return_inverse=True)
    if len(unique_grades) < 2:
        return OrdinalModel(
            np.zeros(0, np.int32), np.zeros(0), np.zeros(0), unique_grades
        )

    flat_features = np.concatenate(rows)
    order = np.argsort(flat_features, kind="stable")
    row_ids = np.repeat(
        np.arange(len(rows), dtype=np.int32), [len(row) for row in rows]
    )[order]
    features, starts, counts = np.unique(
        flat_features[order], return_index=True, return_counts=True
    )

    state = _FitState(level)
    weights = np.zeros(len(features))
    penalties = L1_PENALTY * np.sqrt(counts)
    for _ in range(NUM_FITS):
        fit_penalties = np.where(weights == 0, penalties, RELAXATION_FACTOR * penalties)
        prev_loss = np.inf
        while prev_loss - (
            loss := state.loss() + fit_penalties @ np.abs(weights)
        ) > TOLERANCE * len(rows):
            prev_loss, active = loss, np.flatnonzero(weights)
            grad_ratio = (
                np.abs(np.add.reduceat(state.slopes(slice(None))[0][row_ids], starts))
                / fit_penalties
            )
            candidates = np.flatnonzero((grad_ratio > 1) & (weights == 0))
            selected = candidates[
                np.argsort(-grad_ratio[candidates])[
                    : NEW_FEATURES_PER_SWEEP + len(active) // 2
                ]
            ]
            for feature in [*selected, *active]:
                feature_rows = row_ids[
                    starts[feature] : starts[feature] + counts[feature]
                ]
                weights[feature] = state.move_weight(
                    feature_rows, weights[feature], fit_penalties[feature]
                )
            state.move_thresholds()
    return OrdinalModel(
        features[weights != 0], weights[weights != 0], state.edges[1:-1], unique_grades
    )


class _FitState:
    """Optimizer state: per-row ``scores``, and thresholds padded with -inf and inf as ``edges``."""

    def __init__(self, level: np.ndarray) -> None:
        self.level = level
        self.sizes = np.bincount(level)
        self.scores = np.zeros(len(level))
        cdf = np.cumsum(self.sizes)[:-1] / len(level)
        self.edges = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])

    def loss(self) -> float:
        upper_loss = np.logaddexp(0, self.scores - self.edges[self.level + 1])
        lower_loss = np.logaddexp(0, self.edges[self.level] - self.scores)
        return (upper_loss + lower_loss).sum() - self.sizes @ np.log1p(
            -np.exp(-np.diff(self.edges))
        )

    def slopes(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of the loss with respect to each row's score."""
        level = self.level[rows]
        scores = self.scores[rows]
        upper, lower = (_sigmoid(self.edges[level + side] - scores) for side in (1, 0))
        return 1 - upper - lower, upper * (1 - upper) + lower * (1 - lower)

    def move_weight(self, rows: np.ndarray, weight: float, penalty: float) -> float:
        gradient, hessian = (values.sum() for values in self.slopes(rows))
        target = weight * hessian - gradient
        target = np.sign(target) * max(abs(target) - penalty, 0) / (hessian + 1e-9)
        new_weight = min(max(target, weight - 1), weight + 1)
        self.scores[rows] += new_weight - weight
        return new_weight

    def move_thresholds(self) -> None:
        """Update each threshold by at most half the gap to its neighbour, to preserve ordering."""
        for i in range(1, len(self.edges) - 1):
            is_adjacent = (self.level == i - 1) | (self.level == i)
            cdf = _sigmoid(self.edges[i] - self.scores[is_adjacent])
            gaps = np.diff(self.edges[i - 1 : i + 2])
            sizes = self.sizes[i - 1 : i + 1]
            gap_grad = 1 / np.expm1(gaps)
            gradient = (
                cdf.sum() - sizes[0] - sizes[0] * gap_grad[0] + sizes[1] * gap_grad[1]
            )
            hessian = (
                (cdf * (1 - cdf)).sum() + sizes @ (gap_grad * (1 + gap_grad)) + 1e-9
            )
            self.edges[i] += np.clip(
                -gradient / hessian, -min(1, gaps[0] / 2), min(1, gaps[1] / 2)
            )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
