"""Gradient-boosted decision trees for binary classification, trained on a bounded sample.

Spark's built-in boosted trees predict one row at a time in the JVM. A page's nodes must be scored
in the task that parsed the page and then decoded jointly, so these trees are plain NumPy arrays.
"""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order: node i has children 2i and 2i + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        num_leaves = self.leaves.shape[1]
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        scores = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (
                    values[row_offsets + features[node]] > thresholds[node]
                )
            scores += leaves[node - num_leaves]
        return scores


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2_reg: float = 3.0,
) -> BoostedTrees:
    """Minimise logistic loss with Newton boosting, sampling half the rows and columns per tree."""
    rng = np.random.default_rng(0)
    edges = np.array([_bin_edges(column) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T)
        ]
    )
    model = BoostedTrees(
        *(np.zeros((num_trees, 2**depth), dtype) for dtype in (int, np.float32, float))
    )
    log_odds = np.zeros(len(samples))
    for tree in range(num_trees):
        subsample = np.flatnonzero(rng.random(len(samples)) < 0.5)
        columns = rng.permutation(len(edges))[: (len(edges) + 1) // 2]
        probs = 0.5 + 0.5 * np.tanh(log_odds[subsample] / 2)
        derivatives = labels[subsample] - probs, probs * (1 - probs)
        bins, node = binned[np.ix_(columns, subsample)], np.zeros(
            len(subsample), np.int64
        )
        for num_nodes in 2 ** np.arange(depth):
            column, split_bin = _best_splits(
                bins + node * NUM_BINS, derivatives, num_nodes, l2_reg
            )
            model.features[tree, num_nodes : 2 * num_nodes] = columns[column]
            model.thresholds[tree, num_nodes : 2 * num_nodes] = edges[
                columns[column], split_bin
            ]
            node = 2 * node + (
                bins[column[node], np.arange(len(subsample))] > split_bin[node]
            )
        gradient, hessian = (
            np.bincount(node, weights, 2**depth) for weights in derivatives
        )
        model.leaves[tree] = learning_rate * gradient / (hessian + l2_reg)
        arrays = model.features, model.thresholds, model.leaves
        log_odds += BoostedTrees(
            *(array[tree : tree + 1] for array in arrays)
        ).log_odds(samples)
    return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins. The minimum value always gets its own bin."""
    min_value = column.min()
    above_min = np.append(column[column > min_value], column.max())
    quantiles = np.quantile(above_min, np.linspace(0, 1, NUM_BINS - 2), method="lower")
    return np.array([min_value, *quantiles, np.inf], np.float32)


def _best_splits(
    node_bins: np.ndarray, derivatives: tuple, num_nodes: int, l2_reg: float
) -> tuple:
    """Return the column and bin with the highest split gain for each node in a tree level."""
    gradient, hessian = (
        np.cumsum(
            [
                np.bincount(b, weights, num_nodes * NUM_BINS).reshape(
                    num_nodes, NUM_BINS
                )
                for b in node_bins
            ],
            axis=2,
        )
        for weights in derivatives
    )
    right_gradient = gradient[..., -1:] - gradient
    right_hessian = hessian[..., -1:] - hessian
    gain = gradient**2 / (hessian + l2_reg) + right_gradient**2 / (
        right_hessian + l2_reg
    )
    return np.divmod(
        gain.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), NUM_BINS
    )
