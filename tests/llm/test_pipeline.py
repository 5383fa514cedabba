"""Test each corpus pipeline stage on the output of the previous stage."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from crowdtone.llm.queries import TABLE_SCHEMAS, read_corpus_table
from crowdtone.session import materialize_as_table
from tests.faults import losing_shuffles
from tests.llm.samples import EDGE_CASE_TEXTS, documents, split_words
from tests.llm.test_mixing import compute_exact_targets
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_simhash import (
    find_near_duplicate_pairs,
    find_connected_components,
    simhash,
)


@pytest.fixture(scope="module")
def results(spark, data_dir, corpus):
    edge_case_rows = [
        (-1 - n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = read_corpus_table(spark, data_dir, "documents").filter("doc_id < 400")
    docs = docs.union(docs.filter("doc_id < 5"))
    docs = docs.union(documents(spark, [*edge_case_rows, (None, corpus[0]["text"])]))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        colliding_columns = dict.fromkeys(
            ["score", "fingerprint", "kept", "size", "token_ids"], lit("x")
        )
        docs = materialize_as_table(
            stage(spark, docs.withColumns(colliding_columns), data_dir)
        )
        stage_outputs.append(docs.collect())
    return stage_outputs


def test_quality_filter_drops_only_low_quality_documents(results, labels):
    retained_ids = {row.doc_id for row in results[0]}
    assert all(
        (n in retained_ids) == label["quality"]
        for n, label in labels.items()
        if n < 400
    )


def test_deduplication_keeps_one_document_per_cluster(results):
    fingerprints = {
        row.doc_id: simhash(row.text) for row in results[0] if row.doc_id is not None
    }
    canonical_ids = set(
        find_connected_components(
            fingerprints, find_near_duplicate_pairs(fingerprints)
        ).values()
    )
    assert (
        sorted(row.doc_id for row in results[1])
        == sorted(canonical_ids)
        != sorted(fingerprints)
    )


def test_removes_duplicate_substrings(results):
    deduplicated = brute_force_remove_repeats(
        [(row.doc_id, row.text) for row in results[1]]
    )
    texts = {
        doc_id: remaining.decode(errors="ignore")
        for doc_id, remaining, _, _ in deduplicated
    }
    assert {row.doc_id: row.text for row in results[2]} == texts
    assert all(row.n_chars == len(row.text) for row in results[2] + results[3])


def test_source_word_counts_match_mixing_targets(results):
    counts_before, counts_after = Counter(), Counter()
    for word_counts, rows in ((counts_before, results[2]), (counts_after, results[3])):
        for row in rows:
            word_counts[row.source] += len(split_words(row.text))
    for source, target in compute_exact_targets(counts_before).items():
        assert abs(counts_after[source] - target) <= 0.5


def test_tokens_decode_to_mixed_documents(results, library):
    decoded = sorted((row.doc_id, library.decode(row.token_ids)) for row in results[4])
    assert decoded == sorted((row.doc_id, row.text) for row in results[3])


def test_output_is_unchanged_after_shuffle_data_loss(spark, data_dir, many_partitions):
    small_data_dir = str(Path(data_dir).with_name("sf0.001"))
    baseline = corpus_pipeline.run(spark, small_data_dir).collect()
    with losing_shuffles(spark):
        recovered = corpus_pipeline.run(spark, small_data_dir).collect()
    assert baseline and sorted(recovered) == sorted(baseline)


def test_empty_input_tables_produce_empty_corpus(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
