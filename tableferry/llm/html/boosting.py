"""Gradient-boosted trees for binary classification, stored as arrays for scoring on executors.

Spark ML's trees would need one JVM row per DOM node, plus a shuffle to regroup the scores by page.
These trees are evaluated in the same task that parses the page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree. Node ``i`` branches to ``2i``, or to ``2i + 1`` above its threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        n_samples = features.shape[1]
        sample_ids = np.arange(n_samples)
        nodes = np.ones(n_samples, np.intp)
        values = features.ravel()
        offsets = self.features * n_samples
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes += nodes + (
                values.take(offsets.take(nodes) + sample_ids)
                > self.thresholds.take(nodes)
            )
        return self.leaves.take(nodes - len(self.leaves))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_rounds: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
    samples_per_tree: int = 6000,
) -> list[Tree]:
    """Fit trees whose predictions sum to log-odds. ``features`` has one row per feature.

    Each tree takes a Newton step on the logistic loss. Samples are drawn in proportion to their
    absolute residual and weighted by inverse probability, so the many well-fitted ones are skipped.
    """
    quantiles = np.linspace(0, 1, _BINS + 1)[:-2]
    bin_edges = np.array(
        [np.quantile(np.unique(row), quantiles, method="lower") for row in features]
    )
    bins = np.array(
        [edges.searchsorted(row) for edges, row in zip(bin_edges, features)], np.uint8
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(n_rounds):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals = labels - probs
        sample_probs = np.minimum(
            np.abs(residuals) * samples_per_tree / np.abs(residuals).sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        neg_grad, hess = (
            x[sampled] / sample_probs[sampled] for x in (residuals, probs * (1 - probs))
        )
        trees.append(
            _grow_tree(
                bins[:, sampled], bin_edges, learning_rate * neg_grad, hess, depth
            )
        )
        log_odds += trees[-1].predict(features)
    return trees


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    neg_grad: np.ndarray,
    hess: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level, using histograms to find each node's highest-gain split."""
    split_features = np.zeros(2**depth, np.intp)
    thresholds = np.zeros(2**depth, np.float32)
    sample_ids, nodes = np.arange(bins.shape[1]), np.zeros(bins.shape[1], np.intp)
    for width in (2**level for level in range(depth)):
        hist_indices = bins + nodes * _BINS
        grad_sums, hess_sums = (
            np.array([np.bincount(row, weights, width * _BINS) for row in hist_indices])
            .reshape(-1, width, _BINS)
            .cumsum(axis=2)
            for weights in (neg_grad, hess)
        )
        gains = grad_sums**2 / (hess_sums + _L2_PENALTY)
        gains += (grad_sums[..., -1:] - grad_sums) ** 2 / (
            hess_sums[..., -1:] - hess_sums + _L2_PENALTY
        )
        best_split = (
            gains[..., :-1].transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
        )
        feature, split_bin = np.divmod(best_split, _BINS - 1)
        split_features[width : 2 * width], thresholds[width : 2 * width] = (
            feature,
            bin_edges[feature, split_bin],
        )
        nodes = 2 * nodes + (bins[feature[nodes], sample_ids] > split_bin[nodes])
    grad_sums, hess_sums = (
        np.bincount(nodes, weights, 2**depth) for weights in (neg_grad, hess)
    )
    return Tree(split_features, thresholds, grad_sums / (hess_sums + _L2_PENALTY))
