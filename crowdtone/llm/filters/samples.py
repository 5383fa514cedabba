"""Deterministic, size-limited document sampling for model training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr, lit, xxhash64

from crowdtone.llm.batches import flatten, row_slices
from crowdtone.llm.filters.features import Featurizer, SparseRows
from crowdtone.llm.frames import whole_text
from crowdtone.operators.ordering import first_per_key

FOLDS = 5

_FEATURIZE_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class SampleLimits:
    """Maximum `rows` and total `text_bytes` in a sample. Texts are never truncated."""

    rows: int = 8_000
    text_bytes: int = 32 * 2**20


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return a binary `label`, read from `label_col`, for each `doc_id` outside the holdout set.

    Null ids and labels other than 0 or 1 are ignored. If a document has conflicting labels, 1
    takes precedence.
    """
    valid_labels = labels.filter(~held_out() & col(label_col).cast("int").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )


def draw_sample(
    docs: DataFrame,
    labels: DataFrame | None,
    featurize: Featurizer,
    limits: SampleLimits,
) -> tuple[SparseRows, np.ndarray]:
    """Return features and labels for the documents with the lowest id hashes, in hash order.

    `labels` must have one `label` per `doc_id`. If it is None, all documents are eligible and get
    label 0. Each id is sampled at most once. Texts exceeding the remaining byte budget are skipped.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", whole_text().alias("text")
    )
    sizes = texts.groupBy("doc_id").agg(expr("max(octet_length(text)) AS size"))
    sizes = (
        sizes.withColumn("label", lit(0))
        if labels is None
        else sizes.join(labels, "doc_id")
    )
    candidates = (
        sizes.orderBy(xxhash64("doc_id"), "doc_id").limit(limits.rows).toArrow()
    )

    remaining_bytes = limits.text_bytes
    fits_budget = np.zeros(len(candidates), bool)
    for i, size in enumerate(candidates["size"].to_pylist()):
        fits_budget[i] = size <= remaining_bytes
        remaining_bytes -= size * fits_budget[i]
    selected = candidates.append_column("place", [np.arange(len(candidates))]).filter(
        fits_budget
    )
    sampled_docs = texts.join(
        broadcast(docs.sparkSession.createDataFrame(selected)), "doc_id"
    )
    sample = (
        first_per_key(sampled_docs, "place", "xxhash64(text)")
        .toArrow()
        .sort_by("place")
    )

    sampled_texts = sample["text"].combine_chunks()
    slices = list(row_slices(flatten(sampled_texts)[1], _FEATURIZE_BATCH_BYTES)) or [
        slice(0)
    ]
    features = SparseRows.stack(
        [featurize(sampled_texts[row_slice]) for row_slice in slices]
    )
    return features, sample["label"].to_numpy()
