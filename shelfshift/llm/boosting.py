"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters: tree count, tree depth, bins per feature, learning rate and L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0

    def __post_init__(self):
        if min(self.trees, self.depth, self.bins - 1, self.learning_rate, self.l2) <= 0:
            raise ValueError(f"Not usable: {self}")


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row of each array. Node `n` has children `2n + 1` and `2n + 2`.

    A sample goes right if its value for `features[tree, n]` exceeds `thresholds[tree, n]`. Its log-odds are
    `base` plus the sum of the `leaves` it reaches.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1. Each level is vectorised over all samples and trees."""
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit(
    samples: np.ndarray, labels: np.ndarray, settings: BoostSettings = BoostSettings()
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting on the logistic loss. With no samples, the model always predicts 0.5.

    Ties in split gain are broken by lowest feature index, then by lowest threshold.
    """
    edges = np.array([_bin_edges(values, settings.bins) for values in samples.T])
    binned = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    num_internal_nodes = 2**settings.depth - 1
    model = TreeEnsemble(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((settings.trees, num_internal_nodes), np.intp),
        thresholds=np.zeros((settings.trees, num_internal_nodes)),
        leaves=np.zeros((settings.trees, num_internal_nodes + 1)),
    )
    margins = np.full(len(samples), model.base)
    for tree in range(settings.trees):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for level in range(settings.depth):
            feature, split_bin = _best_splits(
                binned, nodes, 2**level, residuals, hessians, settings
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_slice], model.thresholds[tree, level_slice] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, num_internal_nodes + 1)
            for weights in (residuals, hessians)
        )
        model.leaves[tree] = (
            settings.learning_rate * residual_sum / (hessian_sum + settings.l2)
        )
        margins += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between adjacent distinct values. The last is infinite."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    if len(midpoints) > num_bins:
        midpoints = midpoints[
            np.searchsorted(
                np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
            )
        ]
    return np.pad(midpoints, (0, num_bins - len(midpoints)), constant_values=np.inf)


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and highest left-child bin for each node in a level. The final bin means no split."""
    flat_bins = nodes * settings.bins + binned

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(bin_ids, weights, num_nodes * settings.bins)
                for bin_ids in flat_bins
            ]
        )
        return (
            histograms.reshape(len(binned), num_nodes, settings.bins)
            .transpose(1, 0, 2)
            .cumsum(axis=2)
        )

    left_residual = build_cumulative_histograms(residuals)
    left_hessian = build_cumulative_histograms(hessians)
    gain = left_residual**2 / (left_hessian + settings.l2)
    gain += (left_residual[..., -1:] - left_residual) ** 2 / (
        left_hessian[..., -1:] - left_hessian + settings.l2
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), settings.bins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
