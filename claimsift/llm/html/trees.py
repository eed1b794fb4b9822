"""Gradient-boosted trees that are small enough to travel with a task and score a page inside it."""

from typing import NamedTuple

import numpy as np

from claimsift.llm.learning import (
    bin_edges,
    leaf_value,
    prior_log_odds,
    sigmoid,
    residual_histogram,
    split_gains,
)

BINS = 32
LEARNING_RATE = 0.3
SUBSAMPLE_FRACTION = 0.3


class Tree(NamedTuple):
    """A full binary tree, level by level. Node ``i`` sends values above its threshold to ``2 * i + 1``."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        row_starts = np.arange(len(values)) * values.shape[1]
        node = np.zeros(len(values), np.int64)
        for features, thresholds in zip(self.features, self.thresholds):
            node = 2 * node + (
                values.take(row_starts + features.take(node)) > thresholds.take(node)
            )
        return self.leaves.take(node)


class BoostedTrees(NamedTuple):
    intercept: float
    trees: list[Tree]

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
    ) -> "BoostedTrees":
        """Newton boosting of the logistic loss on binned features, each tree on a fresh share of the rows."""
        edges = np.full((values.shape[1], BINS), np.inf, np.float32)
        for padded, column in zip(edges, values.T):
            cuts = bin_edges(column, BINS)
            padded[: len(cuts)] = cuts
        bins = np.stack(
            [np.searchsorted(cuts, column) for cuts, column in zip(edges, values.T)]
        ).astype(np.uint8)

        model = cls(prior_log_odds(labels), [])
        log_odds = model.log_odds(values)
        draws = np.random.default_rng(seed)
        for _ in range(trees):
            rows = np.flatnonzero(draws.random(len(labels)) < SUBSAMPLE_FRACTION)
            model.trees.append(
                _grow_tree(
                    bins.take(rows, axis=1), edges, labels[rows], log_odds[rows], depth
                )
            )
            log_odds += model.trees[-1].predict(values)
        return model

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(values) for tree in self.trees),
            np.full(len(values), self.intercept),
        )


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    depth: int,
) -> Tree:
    expected = sigmoid(log_odds)
    derivatives = labels - expected, expected * (1 - expected)
    node = np.zeros(len(labels), np.int64)
    features = []
    thresholds = []
    for width in 2 ** np.arange(depth):
        cells = node * BINS + bins
        sums = np.array(
            [
                [np.bincount(own, weights, width * BINS) for own in cells]
                for weights in derivatives
            ]
        )
        gains = split_gains(sums.reshape(2, len(bins), width, BINS)).swapaxes(0, 1)
        feature, cut = np.divmod(gains.reshape(width, -1).argmax(1), BINS)
        features.append(feature)
        thresholds.append(edges[feature, cut])
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > cut[node])
    return Tree(
        features,
        thresholds,
        LEARNING_RATE
        * leaf_value(residual_histogram(node, 2**depth, labels, log_odds)),
    )
