"""Gradient-boosted decision trees for binary classification, on features of shape (n_features, n_examples).

The trees are oblivious: all nodes of a level share one split. Scoring then takes a few vectorised comparisons and
one table lookup per tree, which is far faster in NumPy than traversing general trees.
"""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_EXAMPLES_PER_TREE = 5000
_FEATURE_FRACTION = 0.4
_L2_REGULARISATION = 20.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious decision trees.

    Level ``d`` of tree ``t`` tests ``features[columns[t, d]] > borders[t, d]``, giving one bit of the leaf index.
    """

    columns: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(features.shape[1], np.float32)
        for columns, thresholds, leaf_values in zip(
            self.columns, self.borders, self.leaves
        ):
            total += leaf_values.take(_leaf_indices(features, columns, thresholds))
        return total


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 180,
    depth: int = 6,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees of depth at most 8 by Newton boosting of the logistic loss.

    Splits are chosen on a weighted sample that favours examples with large residuals. Leaf values use all examples.
    """
    if not (0 < depth <= 8 and len(labels) and n_trees > 0):
        raise ValueError(
            "need at least one example and one tree, and a depth from 1 to 8"
        )
    rng = np.random.default_rng(seed)
    candidates = np.array([_candidate_thresholds(row) for row in features])
    binned = np.array(
        [
            np.searchsorted(thresholds, row)
            for thresholds, row in zip(candidates, features)
        ],
        np.uint8,
    )
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = 0.5 + 0.5 * np.tanh(log_odds / 2)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sample_probs = np.minimum(
            _EXAMPLES_PER_TREE
            * (abs(residuals) + 1e-9)
            / (abs(residuals) + 1e-9).sum(),
            1,
        )
        sample = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_subset = rng.permutation(len(features))[
            : max(depth, round(_FEATURE_FRACTION * len(features)))
        ]
        weighted_stats = (
            residuals[sample] / sample_probs[sample],
            hessians[sample] / sample_probs[sample],
        )
        split_features, split_bins = _choose_splits(
            binned[feature_subset].take(sample, axis=1), *weighted_stats, depth
        )

        columns, thresholds = (
            feature_subset[split_features],
            candidates[feature_subset[split_features], split_bins],
        )
        leaf_ids = _leaf_indices(features, columns, thresholds)
        leaf_values = (
            learning_rate
            * np.bincount(leaf_ids, residuals, 1 << depth)
            / (np.bincount(leaf_ids, hessians, 1 << depth) + _L2_REGULARISATION)
        )
        log_odds += leaf_values[leaf_ids]
        trees.append((columns, thresholds, leaf_values.astype(np.float32)))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return quantiles of both the values and the distinct values, so that splits can also separate rare values."""
    levels = np.arange(_N_BINS // 2) / (_N_BINS // 2)
    quantiles = [
        np.quantile(data, levels, method="lower")
        for data in (values, np.unique(values))
    ]
    return np.sort(np.concatenate(quantiles))[1:]


def _choose_splits(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
):
    n_features = len(binned)
    flat_bins = binned + _N_BINS * np.arange(n_features)[:, None]
    weights = np.tile(residuals, n_features), np.tile(hessians, n_features)
    leaf_ids = np.zeros(len(residuals), np.int64)
    splits = []
    for level in range(depth):
        shape, hist_indices = (1 << level, n_features, _N_BINS), (
            flat_bins + leaf_ids * n_features * _N_BINS
        ).ravel()
        g, h = (
            np.bincount(hist_indices, w, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for w in weights
        )
        gain = g**2 / (h + _L2_REGULARISATION) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_REGULARISATION
        )
        feature, split_bin = divmod(
            int(gain[..., :-1].sum(axis=0).argmax()), _N_BINS - 1
        )
        splits.append((feature, split_bin))
        leaf_ids = 2 * leaf_ids + (binned[feature] > split_bin)
    return np.array(splits).T


def _leaf_indices(
    features: np.ndarray, columns: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_ids = np.zeros(features.shape[1], np.uint8)
    for column, threshold in zip(columns, thresholds):
        leaf_ids += leaf_ids + (features[column] > threshold).view(np.uint8)
    return leaf_ids
