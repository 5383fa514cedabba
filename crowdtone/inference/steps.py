"""`Scorer` annotators backed by pretrained models.

Models are passed as loaders: zero-argument functions that run on an executor and return the model,
a callable that takes a list of texts. Each Python worker loads the model once and caches it.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, when

from crowdtone.functions.tone import (
    PROBABILITY_COLUMNS,
    reorder_tone_scores,
    normalize_tone_strict,
)
from crowdtone.operators.names import ARROW_SPANS
from crowdtone.operators.scoring import Annotator, explode_entity_spans, with_text
from crowdtone.operators.tone import tone_from_logits
from crowdtone.schemas import SPANS_TYPE
from crowdtone.sinks.outputs import save_table

Model = Callable[[list[str]], Sequence[Any]]
Loader = Callable[[], Model]


def make_entity_annotator(loader: Loader, batch_size: int = 32) -> Annotator:
    """Return an annotator that extracts `entities` from the full `text`.

    For each text, the model must return a list of (text, label, start), where `start` is 1-based.
    """
    entities_udf = make_model_udf(loader, SPANS_TYPE, ARROW_SPANS, batch_size)
    return lambda posts: posts.withColumn("entities", entities_udf("text"))


def make_tone_annotator(
    loader: Loader, labels: Sequence[str], batch_size: int = 100
) -> Annotator:
    """Return an annotator that classifies `text`, adding `label` and three class probabilities.

    The model must return three logits per text; any other output fails the job. `labels` must
    specify their order, since it varies by model and a mismatch would silently swap tones.
    """
    logits = when(expr("size(_scores) = 3"), reorder_tone_scores("_scores", labels))
    scores_udf = make_model_udf(
        loader, "array<double>", pa.list_(pa.float64()), batch_size
    )

    def classify(posts: DataFrame) -> DataFrame:
        scored = posts.withColumn("_scores", scores_udf("text")).withColumn(
            "_ordered", logits
        )
        labelled = tone_from_logits(scored, "_ordered").drop("_scores", "_ordered")
        return labelled.withColumn("label", normalize_tone_strict("label"))

    return classify


def make_model_udf(
    loader: Loader, spark_type: str, arrow_type: pa.DataType, batch_size: int
) -> Callable[[Column | str], Column]:
    """Wrap a model in an Arrow UDF. Texts are batched by length to reduce padding."""
    cache_key = uuid.uuid4()

    @arrow_udf(spark_type)
    def run_model(column: pa.Array) -> pa.Array:
        model = ModelCache.get(cache_key)
        if model is None:
            model = loader()
            ModelCache.add(cache_key, model)
        texts = column.fill_null("").to_pylist()
        sorted_indices = sorted(range(len(texts)), key=lambda i: len(texts[i]))
        outputs = {}
        for start in range(0, len(texts), batch_size):
            indices = sorted_indices[start : start + batch_size]
            outputs.update(
                zip(indices, model([texts[i] for i in indices]), strict=True)
            )
        return pa.array([outputs[i] for i in range(len(texts))], arrow_type)

    return run_model


def store_entities(
    posts: DataFrame, folder: str, find_entities: Annotator
) -> DataFrame:
    """Overwrite the `spans` table with one row per entity span found in each post."""
    return save_table(
        explode_entity_spans(find_entities(with_text(posts))), folder, "spans"
    )


def store_tones(posts: DataFrame, folder: str, classify_tone: Annotator) -> DataFrame:
    """Overwrite the `tones` table with each post's label and three class probabilities."""
    tones = classify_tone(with_text(posts)).select("id", "label", *PROBABILITY_COLUMNS)
    return save_table(tones, folder, "tones")
