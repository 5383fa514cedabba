"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Based on McMahan et al. (Ad Click Prediction: a View from the Trenches, 2013).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from crowdtone.llm.filters.features import (
    FEATURE_BITS,
    LinearModel,
    SparseRows,
    sigmoid,
    word_ngrams,
)
from crowdtone.llm.filters.samples import SampleLimits, draw_sample


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-feature learning rate `alpha / (beta + gradient norm)`.

    Training runs for `epochs` passes over the examples, or longer if needed to reach `min_updates`.
    """

    alpha: float = 0.5
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    min_updates: int = 4_000

    def fit(self, examples: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the fitted weights and bias.

        A feature gets zero weight if the magnitude of its adjusted gradient sum is at most `l1`.
        """
        # Adjusted gradient sum (z in the paper) and gradient norm per feature, with the bias last.
        grad_sums, grad_norms = np.zeros((2, 2**FEATURE_BITS + 1), np.float32)
        num_updates = len(labels) and max(self.epochs * len(labels), self.min_updates)
        for step in range(num_updates):
            row = step % len(labels)
            entries = slice(*examples.offsets[row : row + 2])
            features = np.append(examples.features[entries], -1)
            values = np.append(examples.values[entries], np.float32(1))
            grad_sum = grad_sums[features]
            grad_norm = grad_norms[features]
            weights = self._leader(grad_sum, grad_norm)
            grad = float(sigmoid(weights @ values) - labels[row]) * values
            grad_norms[features] = new_norm = np.sqrt(
                grad_norm * grad_norm + grad * grad
            )
            grad_sums[features] = (
                grad_sum + grad - (new_norm - grad_norm) / self.alpha * weights
            )
        weights = self._leader(grad_sums, grad_norms)
        return weights[:-1], float(weights[-1])

    def _leader(self, grad_sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        denominator = (self.beta + grad_norms) / self.alpha + self.l2
        return (grad_sums.clip(-self.l1, self.l1) - grad_sums) / denominator


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    limits: SampleLimits = SampleLimits(),
) -> LinearModel:
    """Train a classifier that predicts `label` (1 for high quality, 0 for low) from `text`.

    `labels` must have one row per `doc_id`, as returned by `training_labels`. The training sample
    is bounded by `limits` and selected by id hash, so results are reproducible. Null text is
    treated as empty and duplicate documents count once. With no examples, every text scores 0.5.
    """
    return LinearModel(
        word_ngrams, *optimizer.fit(*draw_sample(docs, labels, word_ngrams, limits))
    )
