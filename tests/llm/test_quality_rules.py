"""Test text metrics against brute force, quantile sketch error bounds, and adaptive thresholds."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from crowdtone.llm import queries
from crowdtone.llm.filters.quality_rules import apply_quality_rules
from crowdtone.llm.filters.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    build_sketches,
)
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, split_words

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_corpus_metrics_are_exact_and_filter_matches_labels(
    spark, data_dir, corpus, labels
):
    rows = {
        row.doc_id: row
        for row in queries.quality_rule_results(spark, data_dir).collect()
    }
    assert {
        doc_id: tuple(row[name] for name in BASE_COLUMNS)
        for doc_id, row in rows.items()
    } == {row["doc_id"]: brute_force_metrics(row["text"]) for row in corpus}
    for doc_id, label in labels.items():
        assert rows[doc_id].kept == (
            label["quality"] == 1 and not rows[doc_id].base_failed
        )


def test_handles_edge_cases_duplicates_and_long_texts(spark):
    text_at_threshold = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        text_at_threshold.replace(" 7 ", " "),
        generate_text(1, 200_000),
        "a b c",
    ]
    rows = [
        *((n, text, None, None) for n, text in enumerate(texts)),
        (4, "one"),
        (None, "d e #|"),
    ]
    docs = documents(spark, rows).withColumns({"kept": lit("x"), "scope": lit(1)})
    result_df = apply_quality_rules(docs)
    expected = [(doc_id, *brute_force_metrics(text)) for doc_id, text, *_ in rows]
    assert Counter(
        collect_sorted_tuples(result_df, "doc_id", *BASE_COLUMNS)
    ) == Counter(expected)
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_thresholds_adapt_per_group_with_fallback_for_small_groups(spark):
    def generate_code(seed):
        return generate_text(seed, 100).replace(" ", "* ")

    rows = [(n, generate_text(n, 100), "news", "en") for n in range(200)]
    rows += [(n, generate_code(n), "repository", "c") for n in range(200, 240)]
    groups = [
        ("news", "en"),
        ("repository", "c"),
        ("new", "c"),
        (None, "en"),
        ("new", None),
    ]
    probe_rows = [(-1 - n, generate_code(0), *group) for n, group in enumerate(groups)]
    rejected_df = apply_quality_rules(documents(spark, rows + probe_rows)).filter(
        "NOT kept"
    )
    assert collect_sorted_tuples(rejected_df, "doc_id", "broken_rules") == [
        (n, ["symbols"]) for n in (-5, -4, -1)
    ]


def test_merged_sketches_stay_within_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2_000).tolist()
    df = spark.createDataFrame(enumerate([*values, None]), "n int, value double")
    merged_df = merge(
        build_sketches(df.selectExpr("n % 7 AS part", "value"), ["part"], "value"), []
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        build_sketches(df, [], "value")
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    count, *estimates = estimate_quantiles(merged_df, [], probabilities).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        exact, rel=RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
