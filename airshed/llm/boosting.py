"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

See Friedman, "Greedy Function Approximation", 2001, and Ke et al., "LightGBM", NeurIPS 2017.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from airshed.llm.batches import sigmoid

BINS = 64
TREES = 100
DEPTH = 4
LEARNING_RATE = 0.15
L2_REGULARIZATION = 1.0
# Fraction of features sampled per tree, so the model does not over-rely on any single feature.
FEATURE_FRACTION = 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        n_trees, n_internal = self.feature.shape
        rows = np.arange(len(features))[:, None]
        trees = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            go_right = (
                features[rows, self.feature[trees, node]] > self.threshold[trees, node]
            )
            node = 2 * node + 1 + go_right
        return sigmoid(self.base + self.leaf[trees, node - n_internal].sum(axis=1))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values. The last edge is infinite."""
    distinct = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(
        column, np.arange(1, BINS + 1) / BINS, method="inverted_cdf"
    )
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature (a row of ``bins``) and last left-hand bin for each node in a level.

    Splitting at the final bin sends every sample left, so it is chosen when no split has any gain.
    """

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(node * BINS + row, weights, n_nodes * BINS) for row in bins
        ]
        return (
            np.reshape(histograms, (len(bins), n_nodes, BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    g = cumulative_histograms(gradient)
    h = cumulative_histograms(hessian)
    gain = g**2 / (h + L2_REGULARIZATION) + (g[..., -1:] - g) ** 2 / (
        h[..., -1:] - h + L2_REGULARIZATION
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), BINS)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = TREES,
    depth: int = DEPTH,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees by minimising logistic loss on labels in [0, 1]. With no rows, predict 0.5."""
    n_trees = n_trees if len(labels) else 0
    n_internal = 2**depth - 1
    model = BoostedTrees(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        np.zeros((n_trees, n_internal), np.int64),
        np.zeros((n_trees, n_internal)),
        np.zeros((n_trees, n_internal + 1)),
    )
    if not n_trees:
        return model
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)]
    )
    logits = np.full(len(labels), model.base)
    rows = np.arange(len(labels))
    rng = np.random.default_rng(seed)
    for tree in range(n_trees):
        probs = sigmoid(logits)
        gradient, hessian = labels - probs, probs * (1 - probs)
        feature_subset = rng.permutation(len(bins))[
            : max(2, round(FEATURE_FRACTION * len(bins)))
        ]
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            best_idx, split_bin = _find_best_splits(
                bins[feature_subset], node, n_nodes, gradient, hessian
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            feature = feature_subset[best_idx]
            model.feature[tree, level], model.threshold[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (bins[feature[node], rows] > split_bin[node])
        g, h = (
            np.bincount(node, weights, n_internal + 1)
            for weights in (gradient, hessian)
        )
        model.leaf[tree] = LEARNING_RATE * g / (h + L2_REGULARIZATION)
        logits += model.leaf[tree, node]
    return model
