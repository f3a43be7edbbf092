"""Gradient-boosted trees for size-bounded training sets, stored as arrays for batch inference on Python workers.

See Friedman, "Greedy Function Approximation" (2001), and Platt, "Probabilistic Outputs for Support Vector Machines"
(1999).
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node n branches to 2n + 2 above its threshold, otherwise to 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        tree_count, split_count = self.features.shape
        tree_indices = np.arange(tree_count)
        sample_indices = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), tree_count), np.int64)
        for _ in range(split_count.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[sample_indices, self.features[tree_indices, nodes]]
                    > self.thresholds[tree_indices, nodes]
                )
            )
        return self.leaves[tree_indices, nodes - split_count].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    tree_count: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees with Newton steps on the logistic loss, choosing splits level-wise from feature histograms."""
    bin_edges = np.array(
        [
            np.quantile(np.unique(column), np.linspace(0, 1, _BINS), method="lower")
            for column in samples.T
        ]
    )
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    global_bins = bins + np.arange(len(bin_edges)) * _BINS
    margins, trees = np.zeros(len(samples)), []
    for _ in range(tree_count):
        probabilities = sigmoid(margins)
        derivatives = (labels - probabilities, probabilities * (1 - probabilities))
        repeated_derivatives = [
            np.repeat(values, len(bin_edges)) for values in derivatives
        ]
        nodes, features, thresholds = np.zeros(len(samples), np.int64), [], []
        for level in range(depth):
            histogram_indices = (nodes[:, None] * bin_edges.size + global_bins).ravel()
            gradient, hessian = (
                np.bincount(histogram_indices, values, bin_edges.size << level)
                .reshape(-1, *bin_edges.shape)
                .cumsum(axis=2)
                for values in repeated_derivatives
            )
            gain = _split_gain(gradient, hessian) + _split_gain(
                gradient[..., -1:] - gradient, hessian[..., -1:] - hessian
            )
            split_feature, split_bin = np.divmod(
                gain.reshape(1 << level, -1).argmax(axis=1), _BINS
            )
            features.extend(split_feature)
            thresholds.extend(bin_edges[split_feature, split_bin])
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), split_feature[nodes]] > split_bin[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, values, 1 << depth) for values in derivatives
        )
        leaves = learning_rate * gradient / (hessian + 1)
        margins += leaves[nodes]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out examples and return the slope and intercept that map margins to probabilities."""
    positive_count = np.count_nonzero(labels)
    targets = np.where(
        labels,
        (positive_count + 1) / (positive_count + 2),
        1 / (len(labels) - positive_count + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
    return tuple(coefficients.tolist())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _split_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + 1)
