"""Histogram-based gradient-boosted trees with logistic loss (Friedman, 2001)."""

from dataclasses import dataclass

import numpy as np

from cityclimate.llm.fitting import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per row. Node ``n`` (1-based) has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict log-odds for each feature row by summing its leaf values across all trees."""
        num_leaves = self.leaves.shape[1]
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        margins = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values.take(row_offsets + features.take(nodes))
                    > thresholds.take(nodes)
                )
            margins += leaves.take(nodes - num_leaves)
        return margins


def _find_best_splits(
    bins: np.ndarray, nodes: np.ndarray, num_nodes: int, derivatives: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return each node's best split feature (a row index into ``bins``) and the last bin of its left child."""
    histogram_indices = [nodes * _NUM_BINS + feature_bins for feature_bins in bins]
    grad_sum, hess_sum = (
        np.array(
            [
                np.bincount(indices, derivative, num_nodes * _NUM_BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(-1, num_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for derivative in derivatives
    )
    gains = grad_sum**2 / (hess_sum + _L2_PENALTY) + (
        grad_sum[..., -1:] - grad_sum
    ) ** 2 / (hess_sum[..., -1:] - hess_sum + _L2_PENALTY)
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 70,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees with Newton boosting. Each tree samples half of the features to avoid relying on any single one."""
    bin_edges = np.quantile(
        rows, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
    ).T
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)],
        np.uint8,
    )
    shape = num_trees, 1 << depth
    model = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, rows.dtype), np.zeros(shape)
    )
    rng = np.random.default_rng(0)
    margins = np.zeros(len(rows))
    row_indices = np.arange(len(rows))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probabilities = sigmoid(margins)
        derivatives = [probabilities - labels, probabilities * (1 - probabilities)]
        sampled_features = rng.permutation(len(bins))[: -(-len(bins) // 2)]
        nodes = np.ones(len(rows), np.int64)
        for num_nodes in (1 << level for level in range(depth)):
            split_features, split_bins = _find_best_splits(
                bins[sampled_features], nodes - num_nodes, num_nodes, derivatives
            )
            features[num_nodes : 2 * num_nodes] = sampled_features[split_features]
            thresholds[num_nodes : 2 * num_nodes] = bin_edges[
                sampled_features[split_features], split_bins
            ]
            nodes = 2 * nodes + (rows[row_indices, features[nodes]] > thresholds[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes - len(leaves), derivative, len(leaves))
            for derivative in derivatives
        )
        leaves[:] = -learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        margins += leaves[nodes - len(leaves)]
    return model
