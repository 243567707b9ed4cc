"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size, learning rate and L2 regularization (``smoothing``)."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    smoothing: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row; node n has children 2n + 1 and 2n + 2.

    A sample goes to the right child if its feature value exceeds the node's threshold. Nodes that
    do not split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict class 1 probabilities with a vectorized, level-wise traversal of all trees."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        node_ids = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    targets: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit trees to minimize log loss on ``targets`` in [0, 1]. With no samples, predict 0.5."""
    edges = np.array([_bin_edges(column, settings.bins) for column in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    bias = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    margins, trees = np.full(len(samples), bias), []
    for _ in range(settings.trees):
        probabilities = _sigmoid(margins)
        residuals = targets - probabilities
        hessians = probabilities * (1 - probabilities)
        split_features, split_bins, leaf_ids = _grow_tree(
            binned, residuals, hessians, settings
        )
        residual_sums = np.bincount(leaf_ids, residuals, 2**settings.depth)
        hessian_sums = np.bincount(leaf_ids, hessians, 2**settings.depth)
        leaf_values = (
            settings.learning_rate * residual_sums / (hessian_sums + settings.smoothing)
        )
        margins += leaf_values[leaf_ids]
        trees.append((split_features, edges[split_features, split_bins], leaf_values))
    return BoostedTrees(bias, *map(np.array, zip(*trees)))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper bin edges: half at quantiles, half evenly spaced to cover gaps in the data."""
    if not len(values):
        return np.full(num_bins, np.inf)
    quantiles = np.quantile(values, np.linspace(0, 1, num_bins // 2, endpoint=False))
    uniform = np.linspace(
        values.min(), values.max(), num_bins - num_bins // 2, endpoint=False
    )[1:]
    return np.sort([*quantiles, *uniform, np.inf])


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree and return each internal node's split feature and bin, and each sample's leaf.

    The split bin is the last bin assigned to the left child.
    """
    node_ids = np.zeros(binned.shape[1], np.intp)
    split_features, split_bins = [], []
    for level in range(settings.depth):
        gains = [
            _compute_split_gains(
                node_ids * settings.bins + column,
                2**level,
                residuals,
                hessians,
                settings,
            )
            for column in binned
        ]
        best_feature, best_bin = np.divmod(
            np.hstack(gains).argmax(axis=1), settings.bins
        )
        sample_bins = binned[best_feature[node_ids], np.arange(len(node_ids))]
        node_ids = 2 * node_ids + (sample_bins > best_bin[node_ids])
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node_ids


def _compute_split_gains(
    histogram_indices: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """Compute the gain of splitting each node after each bin. The last bin represents no split."""
    cum_count, cum_residual, cum_hessian = (
        np.bincount(histogram_indices, weights, num_nodes * settings.bins)
        .reshape(num_nodes, -1)
        .cumsum(axis=1)
        for weights in (None, residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + settings.smoothing)
    right_gain = (cum_residual[:, -1:] - cum_residual) ** 2 / (
        cum_hessian[:, -1:] - cum_hessian + settings.smoothing
    )
    is_invalid_split = (cum_count == 0) | (cum_count == cum_count[:, -1:])
    is_invalid_split[:, -1] = False
    return np.where(is_invalid_split, -np.inf, left_gain + right_gain)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
