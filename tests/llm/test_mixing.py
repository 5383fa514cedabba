"""Tests for source mixing: targets against exact fractions, schedule balance and completeness."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from crowdtone.llm import queries
from crowdtone.llm.mixing import MixtureConfig, SourceMix, golden_stride
from crowdtone.session import overridden
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import (
    HASH_COLLISION_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
)


def compute_exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets, remaining = {}, sum(sizes.values())
    while True:
        words_per_weight = Fraction(remaining, sum(weights.values()))
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source], remaining = (
                3 * sizes[source],
                remaining - 3 * sizes[source],
            )
            del weights[source]


def assert_on_target(usage, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_exact_targets(sizes)
    usage_by_id = {row.doc_id: row for row in usage}
    assert len(usage) == len(rows)
    for doc_id, text, source in rows:
        row = usage_by_id[doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert row.target == pytest.approx(float(targets[source]), rel=1e-12)
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)


def test_corpus_mix_meets_targets(spark, data_dir, corpus):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in corpus]
    assert_on_target(queries.source_mix(spark, data_dir).collect(), rows)


def test_handles_edge_case_rows_and_exhausted_sources(spark):
    sources = [None, "", "Z", "a", "￿", "🦖"]
    rows = [(n, text, sources[n % 6]) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (50, generate_text(1, 30_000), "long"),
        (51, None, "hollow"),
        (None, generate_text(2, 9_000), None),
    ]
    docs = documents(spark, rows + rows[-3:]).withColumns(
        {"size": lit("x"), "n": lit("y")}
    )
    mix = SourceMix(docs, (1, 2, 3))
    usage = mix.usage().collect()
    mixed_docs = mix.documents()
    assert_on_target(usage, rows)

    assert mixed_docs.columns == docs.columns
    texts = {doc_id: text for doc_id, text, _ in rows}
    word_counts = Counter()
    for row in mixed_docs.collect():
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter({row.doc_id: row.taken for row in usage})


def test_schedule_matches_source_weights_in_every_window(spark, many_partitions):
    docs = documents(
        spark, [(n, generate_text(n, 5 + n % 40), "aaabcd"[n % 6]) for n in range(600)]
    )
    shares = {"a": 0.2, "b": 0.45, "c": 0.35}
    weights = spark.createDataFrame(shares.items(), "source string, weight double")
    schedule = sorted(
        SourceMix(docs, weights, MixtureConfig(block_words=16)).schedule().collect()
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_schedule = SourceMix(
            docs.repartition(5), weights, MixtureConfig(block_words=16)
        ).schedule()
        assert sorted(repartitioned_schedule.collect()) == schedule

    words_per_slot = Counter()
    doc_offsets = Counter()
    source_by_slot = {}
    for segment in schedule:
        assert source_by_slot.setdefault(segment.slot, segment.source) == segment.source
        assert segment.place == words_per_slot[segment.slot]
        assert segment.first_word == doc_offsets[segment.doc_id, segment.epoch]
        words_per_slot[segment.slot] += segment.words
        doc_offsets[segment.doc_id, segment.epoch] += segment.words
    assert list(source_by_slot) == list(range(len(source_by_slot))) and set(
        source_by_slot.values()
    ) == set(shares)
    assert sum(num_words != 16 for num_words in words_per_slot.values()) <= len(shares)
    for source, share in shares.items():
        assert (
            abs(
                np.cumsum(
                    [
                        (slot_source == source) - share
                        for slot_source in source_by_slot.values()
                    ]
                )
            ).max()
            < 4
        )
    epochs = [
        [
            doc_id
            for doc_id, epoch in doc_offsets
            if epoch == target_epoch and doc_id % 6 == 3
        ]
        for target_epoch in (0, 1)
    ]
    assert epochs[0] != epochs[1] != sorted(epochs[1]) == sorted(epochs[0])


def test_keeps_distinct_texts_with_same_id(spark):
    mix = SourceMix(
        documents(spark, [(None, text) for text in HASH_COLLISION_TEXTS]), (1,)
    )
    assert sorted(row.text for row in mix.documents().collect()) == sorted(
        HASH_COLLISION_TEXTS
    )


@pytest.mark.parametrize("points", [1, 2, 6, 210, 4_096, 30_030])
def test_golden_stride_visits_every_point(points):
    stride = golden_stride(points)
    assert {slot * stride % points for slot in range(points)} == set(range(points))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_has_zero_usage(spark, rows):
    usage = SourceMix(documents(spark, rows), (1, 2, 3)).usage()
    assert collect_sorted_tuples(usage) == [
        (doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows
    ]
