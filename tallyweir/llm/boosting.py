"""Gradient-boosted trees and isotonic calibration for a small, dense training matrix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NUM_BINS = 48
L2_PENALTY = 1.0
MIN_LEAF_ROWS = 3
MIN_GAIN = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's log-odds as the base score plus the sum of its leaf values."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return self.base + self.leaves[tree, node - num_internal].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 50,
    depth: int = 3,
    learning_rate: float = 0.25,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits.

    Splits have a monotonic constraint: larger feature values must get the larger score. Features
    must therefore be positive indicators of label 1. In return, the model cannot overfit a few
    labels by isolating a spurious interval of a feature.
    """
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    num_internal = 2**depth - 1
    model = BoostedTrees(
        float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))),
        np.zeros((num_trees, num_internal), np.int64),
        np.zeros((num_trees, num_internal)),
        np.zeros((num_trees, num_internal + 1)),
    )
    log_odds = np.full(len(samples), model.base)
    for tree in range(num_trees):
        probability = 1 / (1 + np.exp(-log_odds))
        residual, hessian = labels - probability, probability * (1 - probability)
        node = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, node, num_nodes, residual, hessian
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (
                bins[np.arange(len(samples)), feature[node]] > split_bin[node]
            )
        residual_sums, hessian_sums = (
            np.bincount(node, values, num_internal + 1)
            for values in (residual, hessian)
        )
        model.leaves[tree] = learning_rate * residual_sums / (hessian_sums + L2_PENALTY)
        log_odds += model.leaves[tree, node]
    return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` upper bin edges between the distinct values. The last is infinite."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= NUM_BINS:
        # Use finer bins for small values, where counts and densities differ most.
        midpoints = midpoints[
            (np.linspace(0, 1, NUM_BINS - 1) ** 2 * (len(midpoints) - 1)).astype(int)
        ]
    return np.pad(midpoints, (0, NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and the last bin of its left child.

    A node with insufficient gain sends all samples left.
    """
    num_features = bins.shape[1]
    flat_bins = (
        (node[:, None] * num_features + np.arange(num_features)) * NUM_BINS + bins
    ).ravel()

    def sum_by_child(values: np.ndarray | None) -> np.ndarray:
        weights = None if values is None else np.repeat(values, num_features)
        left = (
            np.bincount(flat_bins, weights, num_nodes * num_features * NUM_BINS)
            .reshape(-1, NUM_BINS)
            .cumsum(axis=1)
        )
        return np.stack([left, left[:, -1:] - left]).reshape(2, num_nodes, -1)

    residual_sums = sum_by_child(residual)
    leaf_values = residual_sums / (sum_by_child(hessian) + L2_PENALTY)
    split_scores = (residual_sums * leaf_values).sum(axis=0)
    is_valid = (sum_by_child(None).min(axis=0) >= MIN_LEAF_ROWS) & (
        leaf_values[0] < leaf_values[1]
    )
    gain = np.where(is_valid, split_scores - split_scores[:, [NUM_BINS - 1]], 0)
    return np.divmod(
        np.where(gain.max(axis=1) > MIN_GAIN, gain.argmax(axis=1), NUM_BINS - 1),
        NUM_BINS,
    )


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    chances: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
    """Fit a calibrator by pooling adjacent violators (PAVA). Empty input maps every score to 0."""
    if not len(scores):
        return IsotonicCalibrator(np.zeros(1), np.zeros(1))
    unique_scores, group_ids, sizes = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, size in zip(
        unique_scores, np.bincount(group_ids, labels), sizes
    ):
        low = high
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives = positives + prev_positives
            size = size + prev_size
        pools.append((low, high, positives, size))
    table = np.array(pools)
    return IsotonicCalibrator(
        table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2)
    )
