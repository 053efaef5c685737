"""Histogram-based decision trees for gradient boosting and random forests.

Both models are fitted on a bounded sample collected by the caller. A model's trees are stored in
flat arrays, so tasks can vectorize traversal over all trees and a whole batch of rows.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

_MAX_BINS = 64


@dataclass(frozen=True)
class TreeEnsemble:
    """Tree nodes as arrays. A row goes to `left`, or to `left + 1` if `feature` exceeds `threshold`.

    Leaves have an infinite threshold and point to themselves, so all traversals take `depth` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def leaf_values(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's leaf value for each row of `features`."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.value[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with logistic loss. The prior and leaf values sum to the log odds."""

    trees: TreeEnsemble
    prior: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 60,
        max_depth: int = 3,
        learning_rate: float = 0.15,
    ) -> BoostedTrees:
        """Fit to binary (0/1) labels. Deterministic for the same rows in the same order."""
        builder = _TreeBuilder(
            features, max_depth, feature_share=0.5, penalty=1.0, least_weight=0.1
        )
        prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        log_odds = np.full(len(labels), prior)
        for _ in range(num_rounds):
            probs = _sigmoid(log_odds)
            log_odds += builder.add_tree(
                learning_rate * (labels - probs), probs * (1 - probs)
            )
        return cls(builder.trees(), prior)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.prior + self.trees.leaf_values(features).sum(axis=1))


@dataclass(frozen=True)
class RandomForest:
    """Deep trees fitted on bootstrap samples, with a random feature subset at each split."""

    trees: TreeEnsemble

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 32,
        max_depth: int = 16,
    ) -> RandomForest:
        """Fit to binary (0/1) labels. Deterministic for the same rows in the same order."""
        builder = _TreeBuilder(
            features, max_depth, feature_share=0.25, penalty=1e-9, least_weight=1.0
        )
        for _ in range(num_trees):
            bootstrap_indices = builder.random.integers(len(labels), size=len(labels))
            sample_weights = np.bincount(
                bootstrap_indices, minlength=len(labels)
            ).astype(float)
            builder.add_tree(sample_weights * labels, sample_weights)
        return cls(builder.trees())

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class fraction in each row's leaves, averaged over all trees."""
        return self.trees.leaf_values(features).mean(axis=1)


class _TreeBuilder:
    """Builds regression trees on features that are quantile-binned once up front.

    A leaf's value is `sum(targets) / (sum(weights) + penalty)`. With gradients and Hessians this is
    a Newton step; with labels and counts it is a class fraction, and splits minimize Gini impurity.
    """

    def __init__(
        self,
        features: np.ndarray,
        max_depth: int,
        feature_share: float,
        penalty: float,
        least_weight: float,
    ) -> None:
        self.borders = [_bin_thresholds(column) for column in features.T]
        self.bins = np.array(
            list(map(np.searchsorted, self.borders, features.T)), np.uint8
        )
        self.depth = max_depth
        self.penalty = penalty
        self.least_weight = least_weight
        self.tried_features = max(round(feature_share * features.shape[1]), 1)
        self.random = np.random.default_rng(0)
        self.nodes: list[tuple[int, float, int, float]] = []
        self.roots: list[int] = []

    def add_tree(self, targets: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Grow a tree breadth-first and return its predictions (0 for rows with zero weight)."""
        predictions = np.zeros(len(targets))
        self.roots.append(len(self.nodes))
        queue = deque([(np.flatnonzero(weights), 0)])
        while queue:
            rows, level = queue.popleft()
            node_targets = targets[rows]
            node_weights = weights[rows]
            split = (
                self._best_split(rows, node_targets, node_weights)
                if level < self.depth
                else None
            )
            if split is None:
                predictions[rows] = leaf_value = node_targets.sum() / (
                    node_weights.sum() + self.penalty
                )
                self.nodes.append((0, np.inf, len(self.nodes), leaf_value))
                continue
            feature, split_bin = split
            left_child = len(self.nodes) + len(queue) + 1
            self.nodes.append(
                (feature, self.borders[feature][split_bin], left_child, 0.0)
            )
            goes_left = self.bins[feature, rows] <= split_bin
            queue += [(rows[goes_left], level + 1), (rows[~goes_left], level + 1)]
        return predictions

    def trees(self) -> TreeEnsemble:
        return TreeEnsemble(
            *map(np.array, zip(*self.nodes)), np.array(self.roots), self.depth
        )

    def _best_split(
        self, rows: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the highest-gain split as (feature, last left bin), or None if there is no gain."""
        candidates = self.random.permutation(len(self.bins))[: self.tried_features]
        flat_bins = (
            self.bins[candidates][:, rows]
            + _MAX_BINS * np.arange(len(candidates))[:, None]
        ).ravel()

        def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
            histogram = np.bincount(
                flat_bins, np.tile(values, len(candidates)), len(candidates) * _MAX_BINS
            )
            return histogram.reshape(len(candidates), _MAX_BINS).cumsum(axis=1)

        def score_node(target_sum: np.ndarray, weight_sum: np.ndarray) -> np.ndarray:
            return target_sum**2 / (weight_sum + self.penalty)

        left_target = build_cumulative_histogram(targets)
        left_weight = build_cumulative_histogram(weights)
        total_target = left_target[:, -1:]
        total_weight = left_weight[:, -1:]
        gains = score_node(left_target, left_weight) + score_node(
            total_target - left_target, total_weight - left_weight
        )
        gains -= score_node(total_target, total_weight)
        gains[
            np.minimum(left_weight, total_weight - left_weight) < self.least_weight
        ] = 0
        best = gains.max(axis=1).argmax()
        if gains[best].max() < 1e-6:
            return None
        # Empty bins between the two sides have equal gain; pick the middle one to maximize the margin.
        tied_bins = np.flatnonzero(gains[best] == gains[best].max())
        return candidates[best], tied_bins[len(tied_bins) // 2]


def _bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return fewer than `_MAX_BINS` thresholds, midway between distinct values or their quantiles."""
    values = np.unique(column)
    if len(values) > _MAX_BINS:
        values = np.quantile(values, np.linspace(0, 1, _MAX_BINS), method="nearest")
    return (values[:-1] + values[1:]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
