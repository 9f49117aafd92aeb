"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 256


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. The children of node `i` are `2i + 1` and `2i + 2`.

    A sample goes to the right child when its value for the node's feature exceeds the node's
    threshold. Nodes that don't split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class BoostingTrainer:
    """Trains an ensemble with Newton steps on the logistic loss (Chen and Guestrin, KDD 2016)."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_weight: float = 0.1
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit a model to `labels` in [0, 1]. With no samples, the model always predicts 0.5."""
        edges = np.array([_bin_edges(column) for column in samples.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)]
        )
        bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        margins = np.full(len(samples), bias)
        rng = np.random.default_rng(self.seed)
        n_sampled_features = max(1, round(self.feature_share * len(edges)))
        trees = []
        for _ in range(self.trees):
            feature_ids = rng.permutation(len(edges))[:n_sampled_features]
            predicted = _sigmoid(margins)
            columns, split_bins, leaves, leaf_indices = self._grow(
                bins[:, feature_ids], labels - predicted, predicted * (1 - predicted)
            )
            trees.append(
                (feature_ids[columns], edges[feature_ids[columns], split_bins], leaves)
            )
            margins += leaves[leaf_indices]
        return BoostedTrees(bias, *map(np.array, zip(*trees)))

    def _grow(
        self, bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree.

        Returns each node's split column and last left bin, the leaf values, and each sample's
        leaf index.
        """
        n_rows, n_columns = bins.shape
        flat_bins = bins + np.arange(n_columns) * _BINS
        nodes = np.zeros(n_rows, np.int64)
        splits = []
        for level in range(self.depth):
            shape = (1 << level, n_columns, _BINS)
            hist_idx = (flat_bins + nodes[:, None] * n_columns * _BINS).ravel()
            residual, hessian = (
                np.bincount(hist_idx, x.repeat(n_columns), np.prod(shape))
                .reshape(shape)
                .cumsum(2)
                for x in (residuals, hessians)
            )
            gains = self._gains(residual, hessian).reshape(shape[0], -1)
            best_splits = np.where(
                gains.max(axis=1) > 0, gains.argmax(axis=1), _BINS - 1
            )
            columns, split_bins = np.divmod(best_splits, _BINS)
            nodes = 2 * nodes + (
                bins[np.arange(n_rows), columns[nodes]] > split_bins[nodes]
            )
            splits.append((columns, split_bins))
        residual, hessian = (
            np.bincount(nodes, x, 1 << self.depth) for x in (residuals, hessians)
        )
        leaves = self.learning_rate * residual / (hessian + self.ridge)
        return *map(np.concatenate, zip(*splits)), leaves, nodes

    def _gains(self, residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Compute the gain of splitting after each bin, given cumulative sums over the bins."""
        total_residual = residual[..., -1:]
        total_hessian = hessian[..., -1:]
        gains = (
            residual**2 / (hessian + self.ridge)
            + (total_residual - residual) ** 2 / (total_hessian - hessian + self.ridge)
            - total_residual**2 / (total_hessian + self.ridge)
        )
        return np.where(
            np.minimum(hessian, total_hessian - hessian) >= self.min_leaf_weight,
            gains,
            0,
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.arange(1, _BINS) * len(values) / _BINS
    last_in_bin = np.unique(np.searchsorted(np.cumsum(counts), quantiles))
    last_in_bin = last_in_bin[last_in_bin < len(distinct) - 1]
    edges = (distinct[last_in_bin] + distinct[last_in_bin + 1]) / 2
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
