"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of lookup table entries: one table per feature and one per selected feature pair.
Cyclic boosting adds a shallow tree to each table in round-robin order, so that no feature absorbs signal
it shares with others. Leaf values are accumulated in the tables; the trees themselves are not stored.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from claimsift.llm.learning import (
    bin_edges,
    leaf_gain,
    leaf_value,
    log_loss,
    prior_log_odds,
    residual_histogram,
    split_gains,
)

BINS, PAIR_BINS = 256, 16
LEARNING_RATE = 0.1
MAX_CYCLES = 300
EARLY_STOPPING_PATIENCE = 10
VALIDATION_FRACTION = 0.2


class Term(NamedTuple):
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, values: np.ndarray, features: tuple[int, ...], num_bins: int
    ) -> "Term":
        edges = tuple(bin_edges(values[:, feature], num_bins) for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(
        self, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
    ) -> np.ndarray:
        return residual_histogram(cells, self.table.size, labels, log_odds).reshape(
            2, *self.table.shape
        )


class AdditiveModel(NamedTuple):
    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, num_pairs: int, seed: int = 0
    ) -> "AdditiveModel":
        """Fit the main effects, then the ``num_pairs`` pairwise interactions that best explain the residuals."""
        val_mask = np.random.default_rng(seed).random(len(labels)) < VALIDATION_FRACTION
        main_effects = [
            Term.blank(values, (feature,), BINS) for feature in range(values.shape[1])
        ]
        model = cls(prior_log_odds(labels), [])._boosted(
            main_effects, values, labels, val_mask
        )
        ranked_pairs = model._pairs_by_promise(values[~val_mask], labels[~val_mask])
        return model._boosted(ranked_pairs[:num_pairs], values, labels, val_mask)

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.intercept)
        for term in self.terms:
            total += term.table.ravel()[term.cells(values)]
        return total

    def _boosted(
        self,
        terms: list[Term],
        values: np.ndarray,
        labels: np.ndarray,
        val_mask: np.ndarray,
    ) -> "AdditiveModel":
        """Boost ``terms`` and return the model extended with them, as of the cycle with the lowest validation loss."""
        log_odds = self.log_odds(values)
        train_idx = np.flatnonzero(~val_mask)
        cells_by_term = [term.cells(values) for term in terms]
        best_loss, best_cycle, best_terms = np.inf, 0, []
        for cycle in range(MAX_CYCLES):
            for term, cells in zip(terms, cells_by_term):
                step = LEARNING_RATE * _fit_shallow_tree(
                    term.histogram(
                        cells[train_idx], labels[train_idx], log_odds[train_idx]
                    )
                )
                term.table[...] += step
                log_odds += step.ravel()[cells]
            loss = log_loss(labels[val_mask], log_odds[val_mask])
            if loss < best_loss:
                best_loss, best_cycle = loss, cycle
                best_terms = [term._replace(table=term.table.copy()) for term in terms]
            elif cycle - best_cycle >= EARLY_STOPPING_PATIENCE:
                break
        return self._replace(terms=[*self.terms, *best_terms])

    def _pairs_by_promise(self, values: np.ndarray, labels: np.ndarray) -> list[Term]:
        """Return zero-initialised terms for all feature pairs, ranked by the gain of their best quadrant split."""
        log_odds = self.log_odds(values)

        def score_interaction(term: Term) -> float:
            corner = (
                term.histogram(term.cells(values), labels, log_odds).cumsum(1).cumsum(2)
            )
            row_sums = corner[:, :, -1:]
            col_sums = corner[:, -1:]
            total = corner[:, -1:, -1:]
            quadrants = (
                corner,
                row_sums - corner,
                col_sums - corner,
                total - row_sums - col_sums + corner,
            )
            return sum(map(leaf_gain, quadrants)).max()

        pairs = [
            Term.blank(values, pair, PAIR_BINS)
            for pair in combinations(range(values.shape[1]), 2)
        ]
        return sorted(pairs, key=score_interaction, reverse=True)


def _fit_shallow_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a depth-2 tree to the histogram and return the leaf value of each cell."""
    if histogram.ndim == 2:
        return _fit_1d_tree(histogram, levels=2)
    trees = _fit_2d_tree(histogram), _fit_2d_tree(histogram.swapaxes(1, 2)).T
    return max(trees, key=lambda tree: (tree * histogram[0]).sum())


def _fit_1d_tree(histogram: np.ndarray, levels: int) -> np.ndarray:
    gains = split_gains(histogram)
    if levels == 0 or gains.max() <= 0:
        return np.full(histogram.shape[1], leaf_value(histogram.sum(1)))
    return np.concatenate(
        [
            _fit_1d_tree(side, levels - 1)
            for side in np.split(histogram, [gains.argmax() + 1], 1)
        ]
    )


def _fit_2d_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits once on the first feature, then once on the second in each child."""
    left = histogram.cumsum(1)
    sides = left, left[:, -1:] - left
    split_idx = sum(
        leaf_gain(side.sum(-1)) + split_gains(side).max(-1) for side in sides
    ).argmax()
    subtrees = [_fit_1d_tree(side[:, split_idx], levels=1) for side in sides]
    return np.repeat(
        subtrees, [split_idx + 1, histogram.shape[1] - split_idx - 1], axis=0
    )
