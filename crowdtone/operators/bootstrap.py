"""Confidence estimates for advice, using a Poisson bootstrap over the underlying posts."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crowdtone.functions.advice import ADVICE_LABELS, advice
from crowdtone.operators.hot_keys import repartition_groups
from crowdtone.operators.scoring import explode_org_mentions
from crowdtone.operators.totals import (
    add_totals,
    entity_sentiment,
    compute_post_contributions,
)
from crowdtone.schemas import TOTAL_COLUMNS, TOTALS_SCHEMA
from crowdtone.session import materialize
from crowdtone.settings import TONES, AdviceRule


def bootstrap_confidence(
    scored: DataFrame,
    rule: AdviceRule = AdviceRule(),
    resamples: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Estimate `p_buy`, `p_hold`, `p_sell` and `p_insufficient` for entities with enough mentions.

    A post's weight in each resample is derived from a hash of `post_no`, so it is consistent across
    its mentions, task retries and reruns. Each task computes partial totals for all resamples with
    NumPy, and Spark sums them. A probability's standard error is at most 0.5 / sqrt(`resamples`).
    """
    totals = entity_sentiment(explode_org_mentions(scored)).filter(
        f"mentions >= {rule.min_mentions}"
    )
    entity_advice = materialize(
        totals.select("entity", "mentions", advice(rule).alias("advice"))
    )
    contributions = compute_post_contributions(scored).selectExpr(
        "entity",
        "mentions",
        "contribution",
        f"array_position(array{TONES}, label) - 1 AS tone",
        f"xxhash64(post_no, {seed}) AS draw",
    )
    partial_totals = (
        repartition_groups(
            contributions,
            entity_advice.selectExpr("entity", "mentions AS size"),
            "entity",
            "draw",
        )
        .sortWithinPartitions("entity")
        .mapInArrow(
            partial(_resampled_totals, resamples), f"resample int, {TOTALS_SCHEMA}"
        )
    )
    probabilities = (
        add_totals(partial_totals, ["entity", "resample"])
        .withColumn("outcome", advice(rule))
        .groupBy("entity")
        .agg(
            *(
                expr(f"avg(int(outcome = '{label}')) AS p_{label.lower()}")
                for label in ADVICE_LABELS
            )
        )
    )
    return entity_advice.drop("mentions").join(probabilities, "entity")


def _resampled_totals(
    resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of contributions by entity and resample."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    for batch in batches:
        entities = batch["entity"].dictionary_encode()
        group_keys = entities.indices.to_numpy() * len(TONES) + batch["tone"].to_numpy()
        order = np.argsort(group_keys, kind="stable")
        unique_keys, starts = np.unique(group_keys[order], return_index=True)
        mentions, contributions = (
            batch[c].to_numpy()[order] for c in ("mentions", "contribution")
        )
        sample_weights = poisson_lookup[
            _random_numbers(batch["draw"].to_numpy()[order], resamples)
        ]

        counts = np.zeros((len(entities.dictionary), resamples), np.int64)
        sums = np.zeros((len(TONES), *counts.shape))
        for key, start, stop in zip(unique_keys.tolist(), starts, [*starts[1:], None]):
            entity, tone = divmod(key, len(TONES))
            counts[entity] += np.einsum(
                "p,pr->r", mentions[start:stop], sample_weights[start:stop]
            )
            sums[tone, entity] = np.einsum(
                "p,pr->r", contributions[start:stop], sample_weights[start:stop]
            )

        entity, resample = np.indices(counts.shape, np.int32).reshape(2, -1)
        columns = [
            resample,
            entities.dictionary.take(entity),
            *map(np.ravel, [counts, *sums]),
        ]
        yield pa.record_batch(columns, names=["resample", "entity", *TOTAL_COLUMNS])


def _random_numbers(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate `count` 16-bit integers per seed using SplitMix64 (Steele, Lea and Flood, 2014)."""
    increments = (
        np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = seeds.view(np.uint64)[:, None] + increments
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.uint16)[:, :count]
