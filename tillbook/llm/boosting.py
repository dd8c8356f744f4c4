"""Array-backed gradient-boosted trees for binary classification, with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 5
    l2: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array, in which node n has children 2n and 2n + 1.

    A sample goes right if its feature exceeds the threshold. A node that does not split has an
    infinite threshold, so all samples take the same number of steps and need no branching.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def margin(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1, vectorized over all samples and trees."""
        num_trees, num_leaves = self.feature.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.ones((len(samples), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (
                samples[row, self.feature[tree, node]] > self.threshold[tree, node]
            )
        return self.base + self.value[tree, node - num_leaves].sum(axis=1)

    def probability(self, samples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margin(samples))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit trees with histogram-based Newton boosting of the logistic loss.

    `monotone_constraints` has one entry per feature: 1 for non-decreasing, -1 for non-increasing
    and 0 for unconstrained. With no training rows, the model always predicts 0.5.
    """
    num_leaves = 1 << settings.depth
    shape = (settings.trees if len(samples) else 0, num_leaves)
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        base_margin, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )
    bin_edges = [_bin_thresholds(column, settings.bins) for column in samples.T]
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )

    margin = np.full(len(samples), base_margin)
    for tree in range(shape[0]):
        probs = _sigmoid(margin)
        grad_stats = np.stack(
            [labels - probs, probs * (1 - probs), np.ones(len(samples))]
        )
        stack = [(1, np.arange(len(samples)), -np.inf, np.inf)]
        while stack:
            node, rows, low, high = stack.pop()
            if node >= num_leaves:
                weight = _leaf_weight(
                    grad_stats[:, rows].sum(axis=1), low, high, settings.l2
                )
                forest.value[tree, node - num_leaves] = settings.learning_rate * weight
                margin[rows] += settings.learning_rate * weight
                continue
            split = _find_best_split(
                binned[rows],
                grad_stats[:, rows],
                monotone_constraints,
                low,
                high,
                settings,
            )
            if split is None:
                stack.append((2 * node, rows, low, high))
                continue
            feature, split_bin, mid = split
            forest.feature[tree, node], forest.threshold[tree, node] = (
                feature,
                bin_edges[feature][split_bin],
            )
            # Enforce monotonicity: all leaf weights on one side stay at or below those on the other.
            bounds = {1: [(low, mid), (mid, high)], -1: [(mid, high), (low, mid)]}
            left_bounds, right_bounds = bounds.get(
                monotone_constraints[feature], [(low, high)] * 2
            )
            goes_right = binned[rows, feature] > split_bin
            stack.append((2 * node, rows[~goes_right], *left_bounds))
            stack.append((2 * node + 1, rows[goes_right], *right_bounds))
    return forest


def _bin_thresholds(column: np.ndarray, bins: int) -> np.ndarray:
    """Return at most `bins` - 1 thresholds, using midpoints of adjacent values if they all fit."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) < bins:
        return midpoints
    quantile_edges = midpoints[
        np.linspace(0, len(midpoints) - 1, bins // 2).astype(int)
    ]
    uniform_edges = np.linspace(values[0], values[-1], bins // 2)[1:-1]
    return np.union1d(quantile_edges, uniform_edges)


def _find_best_split(
    binned: np.ndarray,
    grad_stats: np.ndarray,
    monotone_constraints: Sequence[int],
    low: float,
    high: float,
    settings: BoostingSettings,
) -> tuple[int, int, float] | None:
    """Return the best valid split's feature, bin and mean leaf weight, or None if it has no gain."""

    def compute_weight_and_gain(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = _leaf_weight(sums, low, high, settings.l2)
        return weight, sums[0] * weight - (sums[1] + settings.l2) * weight**2 / 2

    histograms = [
        [np.bincount(column, stat, settings.bins) for column in binned.T]
        for stat in grad_stats
    ]
    left = np.cumsum(histograms, axis=2)
    right = left[:, :, -1:] - left
    (left_weight, left_gain), (right_weight, right_gain) = map(
        compute_weight_and_gain, (left, right)
    )
    is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    is_valid &= (
        np.array(monotone_constraints)[:, None] * (right_weight - left_weight) >= 0
    )
    gain = np.where(
        is_valid,
        left_gain + right_gain - compute_weight_and_gain(grad_stats.sum(axis=1))[1],
        0,
    )
    best = np.unravel_index(gain.argmax(), gain.shape)
    if gain[best] <= 1e-9:
        return None
    return int(best[0]), int(best[1]), (left_weight[best] + right_weight[best]) / 2


def _leaf_weight(sums: np.ndarray, low: float, high: float, l2: float) -> np.ndarray:
    return np.clip(sums[0] / (sums[1] + l2), low, high)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
