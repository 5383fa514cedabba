"""A toxicity classifier trained with positive-unlabeled (PU) learning.

Based on Kiryo et al. (Positive-Unlabeled Learning with Non-Negative Risk Estimator, 2017).
Unlabeled data contains a known fraction of toxic text, the class prior. The loss on non-toxic text
is therefore the unlabeled loss minus the prior times the loss on confirmed toxic text, so no
negative examples are needed.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from crowdtone.llm.batches import sizes_to_offsets
from crowdtone.llm.filters.features import (
    FEATURE_BITS,
    LinearModel,
    SparseRows,
    sigmoid,
    words_and_stems,
)
from crowdtone.llm.filters.samples import SampleLimits, draw_sample

_MIN_LIFT = 2
_STRONG_EVIDENCE_THRESHOLD = 30

# Sampled texts are near-duplicates if this many consecutive feature hashes match at any probe.
_DEDUP_RUN_LENGTH = 8
_DEDUP_PROBES = np.arange(0, 2**FEATURE_BITS, 2**FEATURE_BITS // 8)


@dataclass(frozen=True)
class NonNegativeRisk:
    """Minimizes the non-negative PU logistic risk with `steps` iterations of AdaGrad.

    Feature weights are non-negative, so benign text cannot offset toxic content. A feature is
    selected if it is more than twice as common in toxic texts as in unlabeled ones and its
    likelihood-ratio (G) statistic is at least `min_evidence`. Features with a lower G get a lower
    learning rate and a higher L1 penalty: `penalty / G`, scaled by the weight of one toxic example.
    """

    steps: int = 200
    learning_rate: float = 1.0
    min_evidence: float = 6.0
    penalty: float = 5.0

    def fit(
        self, toxic: SparseRows, unlabeled: SparseRows, prior: float
    ) -> tuple[np.ndarray, float]:
        """Return the fitted weights and bias."""
        dense_weights = np.zeros(2**FEATURE_BITS, np.float32)
        bias = math.log(prior / (1 - prior))
        if len(toxic.offsets) == 1 or len(unlabeled.offsets) == 1:
            return dense_weights, bias
        toxic = _drop_near_duplicates(toxic)
        unlabeled = _drop_near_duplicates(unlabeled)
        g_stats = _g_statistics(toxic, unlabeled)
        features = np.flatnonzero(g_stats >= self.min_evidence)
        toxic_examples = Examples(toxic, features)
        unlabeled_examples = Examples(unlabeled, features)
        example_weight = prior / (len(toxic.offsets) - 1)
        l1_penalties = np.append(example_weight * self.penalty / g_stats[features], 0)
        learning_rates = self.learning_rate * np.append(
            g_stats[features] / _STRONG_EVIDENCE_THRESHOLD, 1
        ).clip(max=1)
        lower_bounds = np.append(np.zeros(len(features)), -np.inf)

        weights = np.append(np.zeros(len(features)), bias)
        grad_sq_sum = 1e-12
        for _ in range(self.steps):
            grad = (
                risk_gradient(toxic_examples, unlabeled_examples, weights, prior)
                + l1_penalties
            )
            grad_sq_sum += grad**2
            weights = np.maximum(
                weights - learning_rates * grad / np.sqrt(grad_sq_sum), lower_bounds
            )
        dense_weights[features] = weights[:-1]
        return dense_weights, float(weights[-1])


def fit_toxicity_classifier(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    optimizer: NonNegativeRisk = NonNegativeRisk(),
    limits: SampleLimits = SampleLimits(),
) -> LinearModel:
    """Train a toxicity classifier on confirmed toxic documents and unlabeled data.

    Documents whose `doc_id` is in `toxic_ids` are the positives, and all of `docs` is the unlabeled
    set. `prior` is the fraction of all documents that are toxic. Both samples are bounded by
    `limits` and selected by id hash, so results are reproducible. Null text is treated as empty
    and duplicate documents count once. With no positive examples, every text scores `prior`.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    labels = toxic_ids.selectExpr("doc_id", "1 AS label").distinct()
    toxic, _ = draw_sample(docs, labels, words_and_stems, limits)
    unlabeled, _ = draw_sample(docs, None, words_and_stems, limits)
    return LinearModel(words_and_stems, *optimizer.fit(toxic, unlabeled, prior))


def estimate_prior(labels: DataFrame) -> float:
    """Estimate the fraction of toxic documents from the `label` column of a random sample.

    The estimate is smoothed with one pseudo-observation of 0.1, so empty input returns 0.1.
    """
    return labels.selectExpr(
        "(coalesce(sum(label), 0) + 0.1D) / (count(*) + 1)"
    ).first()[0]


class Examples:
    """Training examples restricted to selected features. Weight vectors store the bias last."""

    def __init__(self, texts: SparseRows, features: np.ndarray) -> None:
        entries = np.flatnonzero(np.isin(texts.features, features, kind="table"))
        self._count = len(texts.offsets) - 1
        self._rows = np.searchsorted(texts.offsets, entries, "right") - 1
        self._columns = np.searchsorted(features, texts.features[entries])
        self._values = texts.values[entries]

    def risk(self, weights: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Return the mean logistic loss and its gradient, assuming every example has `label`."""
        terms = weights[self._columns] * self._values
        logits = np.bincount(self._rows, terms, self._count) + weights[-1]
        errors = (sigmoid(logits) - label) / self._count
        grad = np.bincount(
            self._columns, errors[self._rows] * self._values, len(weights) - 1
        )
        loss = np.mean(np.logaddexp(0, logits) - label * logits)
        return loss, np.append(grad, errors.sum())


def risk_gradient(
    toxic: Examples, unlabeled: Examples, weights: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of `prior * R(toxic, 1) + max(0, R(unlabeled, 0) - prior * R(toxic, 0))`.

    True risk is non-negative, so a negative estimate of the non-toxic risk means the model is
    overfitting the toxic examples. In that case, return the negated gradient of that estimate so
    the update performs gradient ascent on it.
    """
    unlabeled_loss, unlabeled_grad = unlabeled.risk(weights, 0)
    toxic_loss, toxic_grad = toxic.risk(weights, 0)
    non_toxic_grad = unlabeled_grad - prior * toxic_grad
    if unlabeled_loss < prior * toxic_loss:
        return -non_toxic_grad
    return prior * toxic.risk(weights, 1)[1] + non_toxic_grad


def _g_statistics(toxic: SparseRows, unlabeled: SparseRows) -> np.ndarray:
    """Return each feature's G statistic if its lift in toxic texts exceeds `_MIN_LIFT`, else 0."""
    sizes = len(toxic.offsets) - 1, len(unlabeled.offsets) - 1
    g_stats = np.zeros(2**FEATURE_BITS, np.float32)
    features, toxic_counts = np.unique(toxic.features, return_counts=True)
    unlabeled_counts = np.bincount(unlabeled.features, minlength=len(g_stats))[features]
    toxic_fraction = sizes[0] / sum(sizes)
    totals = toxic_counts + unlabeled_counts
    log_ratio = toxic_counts * np.log(toxic_counts / totals / toxic_fraction)
    log_ratio += unlabeled_counts * np.log(
        np.maximum(unlabeled_counts, 1) / totals / (1 - toxic_fraction)
    )
    g_stats[features] = (
        2
        * log_ratio
        * (toxic_counts * sizes[1] > _MIN_LIFT * unlabeled_counts * sizes[0])
    )
    return g_stats


def _drop_near_duplicates(texts: SparseRows) -> SparseRows:
    """Drop texts sharing a run of hashes with an earlier one, to avoid inflating feature counts."""
    seen, sizes = set(), np.diff(texts.offsets)
    row_mask = np.zeros(len(sizes), bool)
    for row, features in enumerate(np.split(texts.features, texts.offsets[1:-1])):
        run_starts = features[:-_DEDUP_RUN_LENGTH].searchsorted(_DEDUP_PROBES)
        runs = {
            features[start : start + _DEDUP_RUN_LENGTH].tobytes()
            for start in run_starts
        }
        row_mask[row] = seen.isdisjoint(runs)
        seen |= runs
    entry_mask = np.repeat(row_mask, sizes)
    return SparseRows(
        sizes_to_offsets(sizes[row_mask]),
        texts.features[entry_mask],
        texts.values[entry_mask],
    )
