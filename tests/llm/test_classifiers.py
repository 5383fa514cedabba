"""Tests for the quality and toxicity classifiers: optimisers, sampling and held-out accuracy."""

import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from crowdtone.llm import queries
from crowdtone.llm.filters.features import (
    SparseRows,
    sigmoid,
    word_ngrams,
    words_and_stems,
)
from crowdtone.llm.filters.quality_classifier import Ftrl, fit_quality_classifier
from crowdtone.llm.filters.samples import SampleLimits, draw_sample, training_labels
from crowdtone.llm.filters.toxicity import (
    Examples,
    NonNegativeRisk,
    estimate_prior,
    fit_toxicity_classifier,
    risk_gradient,
)
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "query, label, threshold, least",
    [
        (queries.quality_scores, "quality", 0.3, 0.98),
        (queries.toxicity_scores, "toxic", 0.5, 0.95),
    ],
)
def test_held_out_accuracy(
    spark, data_dir, corpus, labels, query, label, threshold, least
):
    rows = query(spark, data_dir).collect()
    assert len(rows) == len(corpus)
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == is_held_out(row.doc_id)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id][label] for row in held_out_rows])
        >= least
    )


def test_held_out_toxicity_precision_and_recall(spark, data_dir):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    labels_df = queries.read_corpus_table(spark, large_data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    precision, recall = held_out_df.selectExpr(
        "sum(predicted * toxic) / sum(predicted)", "sum(predicted * toxic) / sum(toxic)"
    ).first()
    assert precision >= 0.95 and recall >= 0.9


def test_training_excludes_held_out_and_invalid_labels(spark):
    rows = [
        *((n, n % 2) for n in range(40)),
        (None, 1),
        (41, None),
        (42, 7),
        (0, 1),
        (0, 0),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    assert collect_sorted_tuples(training_labels(labels_df, "quality")) == [
        (n, 1 if n == 0 else n % 2) for n in range(40) if not is_held_out(n)
    ]


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    features = rng.random((30, 4)).astype(np.float32)
    labels = rng.integers(2, size=30)
    ftrl = Ftrl(alpha=0.3, beta=1, l1=0.1, l2=0.5, epochs=1, min_updates=0)
    z, n = np.zeros((2, 5))

    def compute_weight(i):
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    for row, label in zip(features, labels):
        x = np.append(row, 1)
        w = np.array([compute_weight(i) for i in range(5)])
        g = (1 / (1 + math.exp(-w @ x)) - label) * x
        z += g - (np.sqrt(n + g * g) - np.sqrt(n)) / ftrl.alpha * w
        n += g * g
    examples = SparseRows(
        np.arange(31) * 4, np.tile(np.arange(4), 30), features.ravel()
    )
    weights, bias = ftrl.fit(examples, labels)
    assert [*weights[:4], bias] == pytest.approx(
        [compute_weight(i) for i in range(5)], abs=1e-5
    )


def test_negative_risk_estimate_triggers_gradient_ascent():
    indices = np.array([0])
    toxic = Examples(SparseRows(np.array([0, 1]), indices, np.ones(1)), indices)
    unlabelled = Examples(
        SparseRows(np.array([0, 0]), indices[:0], np.ones(0)), indices
    )
    assert risk_gradient(toxic, unlabelled, np.array([0.0, 0.0]), prior=0.3)[0] < 0
    assert risk_gradient(toxic, unlabelled, np.array([9.0, -3.0]), prior=0.3)[0] > 0


def test_detects_unlabelled_toxic_texts_regardless_of_length():
    # The "insults" are nonsense words, made up for this test.
    insults = ["grobnak", "Grobnaks!", "zzyrk,", "ZZYRK"]
    texts = [
        generate_text(n, 60) + f" {insults[n % 4]}" * (n % 5 == 0) for n in range(500)
    ]
    features = [words_and_stems(pa.array(subset)) for subset in (texts[:150:5], texts)]
    weights, bias = NonNegativeRisk().fit(*features, prior=0.2)
    eval_texts = [
        *texts,
        generate_text(900, 50_000),
        generate_text(900, 50_000) + " zzyrk",
        "",
    ]
    flagged = sigmoid(words_and_stems(pa.array(eval_texts)).dot(weights) + bias) >= 0.5
    assert flagged.tolist() == [*(n % 5 == 0 for n in range(500)), False, True, False]


def test_ambiguous_word_is_flagged_only_at_high_relative_frequency():
    # The "insult" is a nonsense word, made up for this test.
    toxic = [generate_text(n, 100) + " grobnak" * 3 for n in range(100)]
    benign = [generate_text(n, 1_000) + " grobnak" * 3 for n in range(100, 250)]
    texts = [*toxic, *benign, *(generate_text(n, 100) for n in range(250, 1_000))]
    positives, unlabelled = (
        words_and_stems(pa.array(subset)) for subset in (toxic[:40], texts)
    )
    weights, bias = NonNegativeRisk().fit(positives, unlabelled, prior=0.1)
    assert np.flatnonzero(unlabelled.dot(weights) + bias >= 0).tolist() == list(
        range(100)
    )


@pytest.mark.parametrize("featurize", [word_ngrams, words_and_stems])
def test_features_do_not_depend_on_neighbouring_rows(featurize):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    per_row_features = SparseRows.stack([featurize(pa.array([text])) for text in texts])
    assert all(map(np.array_equal, featurize(pa.array(texts)), per_row_features))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [(n % 50, "w" * (10 + n % 50)) for n in range(100)] + [(50, "w" * 999)]
    )
    labels = docs.selectExpr("doc_id", "int(n_chars) AS label").distinct()
    _, sizes = draw_sample(
        docs, labels, word_ngrams, SampleLimits(rows=60, text_bytes=500)
    )
    _, repartitioned_sizes = draw_sample(
        docs.repartition(5), labels, word_ngrams, SampleLimits(60, 500)
    )
    assert (
        480 < sizes.sum() <= 500
        and len(set(sizes)) == len(sizes)
        and list(sizes) == list(repartitioned_sizes)
    )
    assert len(draw_sample(docs, None, word_ngrams, SampleLimits(rows=7))[1]) == 7


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "one"),
        (99, generate_text(1, 200_000)),
    ]
    docs = documents(spark, rows).withColumns({"score": lit("x"), "label": lit("x")})
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(100)], "doc_id long, label int"
    )
    toxicity_model = fit_toxicity_classifier(
        docs, labels.filter("label = 1"), prior=0.5
    )
    for model in (fit_quality_classifier(docs, labels), toxicity_model):
        scored = (
            model.score(docs).selectExpr("hash(coalesce(text, ''))", "score").collect()
        )
        assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
        assert len(set(scored)) == len(dict(scored))


def test_empty_training_set_yields_neutral_scores(spark):
    empty_docs = documents(spark, [])
    eval_docs = documents(spark, [(1, "text")])
    labels = empty_docs.selectExpr("doc_id", "1 AS label")
    quality_model = fit_quality_classifier(empty_docs, labels)
    toxicity_model = fit_toxicity_classifier(empty_docs, labels, estimate_prior(labels))
    assert quality_model.score(empty_docs).collect() == []
    assert quality_model.score(eval_docs).first().score == 0.5
    assert toxicity_model.score(eval_docs).first().score == pytest.approx(0.1)
