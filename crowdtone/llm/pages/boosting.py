"""Histogram-based gradient-boosted trees for binary classification, with vectorized inference."""

import math
from dataclasses import dataclass

import numpy as np

from crowdtone.llm.filters.features import sigmoid

_BINS = 32
_SAMPLES_PER_ERROR = 2
_MIN_SAMPLES = 3_000


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees, one per row, with the children of split `i` at `2i + 1` and `2i + 2`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return per-sample log-odds for a matrix of shape (features, samples)."""
        num_samples = feature_matrix.shape[1]
        values = feature_matrix.ravel()
        sample_ids = np.arange(num_samples)
        scores = np.zeros(num_samples)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node_ids = np.zeros(num_samples, np.int64)
            offsets = features * num_samples
            for _ in range(len(features).bit_length()):
                node_ids = (
                    2 * node_ids
                    + 1
                    + (values[offsets[node_ids] + sample_ids] > thresholds[node_ids])
                )
            scores += leaves[node_ids - len(features)]
        return scores


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss. Each tree samples a `feature_share` of the features."""

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.3
    l2: float = 5.0
    feature_share: float = 0.4

    def fit(self, feature_matrix: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit the ensemble on one or more labeled samples. Training is deterministic."""
        bin_edges = np.quantile(
            feature_matrix, np.arange(1, _BINS + 1) / _BINS, axis=1, method="lower"
        ).T
        bin_edges[:, -1] = np.inf
        binned = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, feature_matrix)
            ]
        )
        rng = np.random.default_rng(0)
        log_odds = np.zeros(len(labels))
        trees = []
        for _ in range(self.trees):
            feature_ids = rng.permutation(len(feature_matrix))[
                : math.ceil(self.feature_share * len(feature_matrix))
            ]
            probs = sigmoid(log_odds)
            grad, hess = probs - labels, probs * (1 - probs)
            # Downsample examples with small gradients and reweight by the inverse sampling rate.
            sample_rate = np.clip(
                _SAMPLES_PER_ERROR * np.abs(grad), _MIN_SAMPLES / len(labels), 1
            )
            sample_ids = np.flatnonzero(rng.random(len(labels)) < sample_rate)
            features, bins, leaves = self._grow(
                binned[np.ix_(feature_ids, sample_ids)],
                (grad / sample_rate)[sample_ids],
                (hess / sample_rate)[sample_ids],
            )
            trees.append(
                (feature_ids[features], bin_edges[feature_ids[features], bins], leaves)
            )
            log_odds += BoostedTrees(*(array[None] for array in trees[-1])).log_odds(
                feature_matrix
            )
        return BoostedTrees(*map(np.array, zip(*trees)))

    def _grow(
        self, binned: np.ndarray, grad: np.ndarray, hess: np.ndarray
    ) -> list[np.ndarray]:
        """Grow one tree level by level, choosing the highest-gain split for each node."""
        node_ids, sample_ids, splits = (
            np.zeros(len(grad), np.int64),
            np.arange(len(grad)),
            [],
        )
        for level in range(self.depth):
            hist_indices, hist_size = binned + node_ids * _BINS, _BINS << level
            histograms = [
                [np.bincount(row, values, hist_size) for row in hist_indices]
                for values in (grad, hess)
            ]
            left_sums = np.reshape(histograms, (2, len(binned), -1, _BINS)).cumsum(
                axis=3
            )
            gain = sum(
                side[0] ** 2 / (side[1] + self.l2)
                for side in (left_sums, left_sums[..., -1:] - left_sums)
            )
            best_splits = gain.swapaxes(0, 1).reshape(2**level, -1).argmax(axis=1)
            features, bins = divmod(best_splits, _BINS)
            node_ids = 2 * node_ids + (
                binned[features[node_ids], sample_ids] > bins[node_ids]
            )
            splits.append((features, bins))
        grad_sums, hess_sums = (
            np.bincount(node_ids, weights, 2**self.depth) for weights in (grad, hess)
        )
        leaves = -self.learning_rate * grad_sums / (hess_sums + self.l2)
        return [*map(np.concatenate, zip(*splits)), leaves]
