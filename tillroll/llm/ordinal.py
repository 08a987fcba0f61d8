"""Cumulative-link ordinal regression on sparse features.

A single weight vector scores each example, and ordered thresholds map the scores to grades:
``P(grade > k) = sigmoid(score - thresholds[k])``. (McCullagh, "Regression models for ordinal data", 1980.)
"""

from dataclasses import dataclass

import numpy as np

_MAX_SWEEPS = 60
_NEW_FEATURES_PER_SWEEP = 200
_MAX_STEP = 1.0


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with no duplicate entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        ).astype(float)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], self.shape[1]
        ).astype(float)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model. ``grades`` holds the distinct training labels, ascending, and ``thresholds`` separates them."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return the predicted probability of each grade for each row."""
        cdf = _sigmoid(
            _pad_thresholds(self.thresholds) - features.times(self.weights)[:, None]
        )
        return np.diff(cdf, axis=1)


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, penalty: float
) -> OrdinalModel:
    """Maximise the L1-penalised log-likelihood by coordinate descent, with regularisation strength ``penalty``.

    Each sweep updates the active set and the features with the largest gradients, so a feature that only
    co-occurs with a stronger one never gets a weight. With fewer than two distinct grades the model is constant.
    """
    levels, y = np.unique(grades, return_inverse=True)
    weights = np.zeros(features.shape[1])
    if len(levels) < 2:
        return OrdinalModel(
            weights, np.zeros(0), levels if len(levels) else np.zeros(1)
        )

    cdf = np.cumsum(np.bincount(y))[:-1] / len(y)
    thresholds = np.log(cdf / (1 - cdf))
    scores = np.zeros(len(y))
    order = np.argsort(features.columns, kind="stable")
    rows = features.rows[order]
    values = features.values[order]
    column_offsets = np.searchsorted(
        features.columns[order], np.arange(len(weights) + 1)
    )

    for _ in range(_MAX_SWEEPS):
        cutpoints = _pad_thresholds(thresholds)
        cdf_lo, cdf_hi = _cumulative_probabilities(cutpoints, y, scores)
        abs_gradient = np.abs(features.transposed_times(1 - cdf_lo - cdf_hi))
        ranked = np.argsort(-abs_gradient, kind="stable")
        candidates = ranked[(abs_gradient[ranked] > penalty) & (weights[ranked] == 0)][
            :_NEW_FEATURES_PER_SWEEP
        ]
        for column in [*np.flatnonzero(weights), *candidates]:
            entries = slice(column_offsets[column], column_offsets[column + 1])
            idx, x = rows[entries], values[entries]
            step = _weight_step(
                weights[column],
                x,
                *_cumulative_probabilities(cutpoints, y[idx], scores[idx]),
                penalty
            )
            weights[column] += step
            scores[idx] += step * x
        thresholds = thresholds + _threshold_steps(cutpoints, y, scores)
    return OrdinalModel(weights, thresholds, levels)


def _weight_step(
    weight: float, x: np.ndarray, cdf_lo: np.ndarray, cdf_hi: np.ndarray, penalty: float
) -> float:
    """Compute a clipped Newton step for one weight, with soft thresholding for the L1 penalty."""
    hessian = (x * x) @ (cdf_lo * (1 - cdf_lo) + cdf_hi * (1 - cdf_hi)) + 1e-9
    unpenalised = weight - x @ (1 - cdf_lo - cdf_hi) / hessian
    penalised = np.sign(unpenalised) * max(abs(unpenalised) - penalty / hessian, 0.0)
    max_step = _MAX_STEP / np.abs(x).mean()
    return min(max(penalised - weight, -max_step), max_step)


def _threshold_steps(
    cutpoints: np.ndarray, y: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Compute a Newton step for each threshold, clipped to preserve their order."""
    cdf_lo, cdf_hi = _cumulative_probabilities(cutpoints, y, scores)
    gaps = np.diff(cutpoints)
    gap_gradient = (np.exp(-gaps) / -np.expm1(-gaps))[y]
    gap_hessian = gap_gradient * (1 + gap_gradient)

    def sum_by_threshold(
        upper_terms: np.ndarray, lower_terms: np.ndarray
    ) -> np.ndarray:
        return np.bincount(y, upper_terms)[:-1] + np.bincount(y, lower_terms)[1:]

    gradient = sum_by_threshold(cdf_hi - 1 - gap_gradient, cdf_lo + gap_gradient)
    hessian = (
        sum_by_threshold(
            cdf_hi * (1 - cdf_hi) + gap_hessian, cdf_lo * (1 - cdf_lo) + gap_hessian
        )
        + 1e-9
    )
    return np.clip(
        -gradient / hessian,
        -np.minimum(gaps[:-1] / 3, _MAX_STEP),
        np.minimum(gaps[1:] / 3, _MAX_STEP),
    )


def _cumulative_probabilities(
    cutpoints: np.ndarray, y: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P(grade < true grade)`` and ``P(grade <= true grade)`` for each example."""
    return _sigmoid(cutpoints[y] - scores), _sigmoid(cutpoints[y + 1] - scores)


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
