"""Histogram gradient-boosted trees for binary classification, and isotonic calibration.

All trees are complete and have the same depth, so a forest is stored as three flat arrays, and inference is
vectorized across rows and trees, one level per step.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. Each tree samples ``feature_share`` of the features so that none dominates on small datasets."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 0.5
    feature_share: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """Tree ensemble, one row per tree. Node n routes to 2n + 2 if its feature exceeds its threshold, else to 2n + 1."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            flat_idx = trees * n_splits + nodes
            nodes = (
                2 * nodes
                + 1
                + (
                    np.take_along_axis(rows, self.features.take(flat_idx), 1)
                    > self.thresholds.take(flat_idx)
                )
            )
        return _logistic(self.base + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    prior: float,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Minimize logistic loss by Newton boosting. ``prior`` counts as one row, and is the prediction given no data."""
    base_rate = (labels.sum() + prior) / (len(labels) + 1)
    n_trees = params.n_trees if 0 < labels.sum() < len(labels) else 0
    n_splits = 2**params.depth - 1
    forest = Forest(
        float(np.log(base_rate / (1 - base_rate))),
        np.zeros((n_trees, n_splits), np.intp),
        np.zeros((n_trees, n_splits)),
        np.zeros((n_trees, n_splits + 1)),
    )
    edges = np.array([_bin_edges(column) for column in rows.T])
    binned = np.array(
        [np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)], np.uint8
    )
    margins = np.full(len(labels), forest.base)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(params.seed)
    for tree in range(n_trees):
        predicted = _logistic(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        sampled_features = rng.permutation(len(edges))[
            : max(round(params.feature_share * len(edges)), 1)
        ]
        nodes = np.zeros(len(labels), np.intp)
        for level in range(params.depth):
            best_features, bins = _find_best_splits(
                binned[sampled_features],
                nodes,
                2**level,
                gradients,
                hessians,
                params.l2,
            )
            features = sampled_features[best_features]
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_slice], forest.thresholds[tree, level_slice] = (
                features,
                edges[features, bins],
            )
            nodes = 2 * nodes + (binned[features[nodes], row_indices] > bins[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, n_splits + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margins += forest.leaves[tree, nodes]
    return forest


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute the upper edges of approximate quantile bins as midpoints between values, padded with infinity."""
    distinct, counts = np.unique(column, return_counts=True)
    quantile = np.cumsum(counts) * (_NUM_BINS - 1) // max(len(column), 1)
    inner_edges = ((distinct[1:] + distinct[:-1]) / 2)[
        np.diff(quantile, prepend=0)[:-1] > 0
    ]
    return np.pad(
        inner_edges, (0, _NUM_BINS - len(inner_edges)), constant_values=np.inf
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and the last bin of its left child. If no split has a gain, all rows go left."""
    histogram_indices = nodes * _NUM_BINS + binned

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, n_nodes * _NUM_BINS).reshape(n_nodes, _NUM_BINS)
            for idx in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    grad_sum = build_cumulative_histograms(gradients)
    hess_sum = build_cumulative_histograms(hessians)
    split_scores = grad_sum**2 / (hess_sum + l2) + (
        grad_sum[..., -1:] - grad_sum
    ) ** 2 / (hess_sum[..., -1:] - hess_sum + l2)
    best_features = split_scores.max(axis=2).argmax(axis=1)
    bins = np.full(n_nodes, _NUM_BINS - 1)
    for node, bin_scores in enumerate(split_scores[np.arange(n_nodes), best_features]):
        if bin_scores.max() > bin_scores[-1] + 1e-9:
            # Bins that are empty for this node tie. Pick the middle one for the widest margin.
            tied = np.flatnonzero(bin_scores == bin_scores.max())
            bins[node] = tied[len(tied) // 2]
    return best_features, bins


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from raw scores to observed positive rates."""

    scores: np.ndarray
    rates: np.ndarray

    def apply(self, raw_scores: np.ndarray) -> np.ndarray:
        """Convert raw scores to calibrated probabilities."""
        return np.interp(raw_scores, self.scores, self.rates)


def fit_isotonic(raw_scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression by pooling adjacent violators. Return the identity mapping unless both classes occur."""
    if not 0 < labels.sum() < len(labels):
        return Calibration(np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    scores, inverse, counts = np.unique(
        raw_scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        scores.tolist(), np.bincount(inverse, labels).tolist(), counts.tolist()
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    points = {
        score: positives / count
        for low, high, positives, count in pools
        for score in (low, high)
    }
    return Calibration(np.array(list(points)), np.array(list(points.values())))
