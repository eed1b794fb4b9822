"""Shared utilities for the boosted models: feature binning, logistic loss, leaf values and split gains."""

import numpy as np

L2_REGULARISATION = 2.0


def bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the edges of at most ``max_bins`` quantile bins, each edge midway between two distinct values."""
    unique_values, counts = np.unique(values, return_counts=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(unique_values) <= max_bins:
        return midpoints
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
    )
    return midpoints[np.unique(np.minimum(quantile_indices, len(midpoints) - 1))]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed prior log-odds, which are 0 for empty input and finite for a single class."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def log_loss(labels: np.ndarray, log_odds: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum())


def residual_histogram(
    cell_indices: np.ndarray, num_cells: int, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the residuals (first row) and Hessians (second row) of the logistic loss per histogram cell."""
    probabilities = sigmoid(log_odds)
    return np.stack(
        [
            np.bincount(cell_indices, weights, num_cells)
            for weights in (labels - probabilities, probabilities * (1 - probabilities))
        ]
    )


def leaf_value(sums: np.ndarray) -> np.ndarray:
    """Return each leaf's regularised Newton step from its residual and Hessian sums."""
    return sums[0] / (sums[1] + L2_REGULARISATION)


def leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * leaf_value(sums)


def split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting after each bin along the last axis. The last bin's gain is zero."""
    left = histogram.cumsum(-1)
    total = left[..., -1:]
    return leaf_gain(left) + leaf_gain(total - left) - leaf_gain(total)
