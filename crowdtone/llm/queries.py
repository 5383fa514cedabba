"""Named queries that run each corpus operator on a data directory with production settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crowdtone.llm.dedup.repeats import remove_duplicate_substrings
from crowdtone.llm.dedup.simhash import cluster_near_duplicates
from crowdtone.llm.filters.features import LinearModel
from crowdtone.llm.filters.quality_classifier import fit_quality_classifier
from crowdtone.llm.filters.quality_rules import apply_quality_rules
from crowdtone.llm.filters.samples import held_out, training_labels
from crowdtone.llm.filters.toxicity import estimate_prior, fit_toxicity_classifier
from crowdtone.llm.mixing import SourceMix
from crowdtone.llm.pages.main_text import extract_main_text
from crowdtone.llm.tokens.codec import encode_and_verify
from crowdtone.llm.tokens.counts import count_tokens
from crowdtone.llm.tokens.vocabulary import Vocabulary
from crowdtone.session import repartition_small_scan
from crowdtone.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (1, 2, 3)

_TEXT_BYTES_EXPR = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `TABLE_SCHEMAS` from a data directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_production_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the tokenizer from `folder`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary.read(Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def fit_quality_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Fit the quality classifier on the labelled documents, excluding the held-out set."""
    labels = training_labels(read_corpus_table(spark, data_dir, "labels"), "quality")
    return fit_quality_classifier(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    return count_tokens(
        _read_documents(spark, data_dir), load_production_vocabulary()
    ).selectExpr(
        "doc_id",
        _TEXT_BYTES_EXPR,
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, and hash the remaining text."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        _TEXT_BYTES_EXPR,
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, and flag the held-out documents for evaluation."""
    scored = fit_quality_model(spark, data_dir).score(_read_documents(spark, data_dir))
    return _select_predictions(scored, QUALITY_THRESHOLD)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply the rules for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(_read_documents(spark, data_dir))
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "broken_rules")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    return SourceMix(_read_documents(spark, data_dir), SOURCE_WEIGHTS).usage()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document id in its near-duplicate cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity. Negative labels are used only to estimate the prior."""
    labels = training_labels(read_corpus_table(spark, data_dir, "labels"), "toxic")
    train_docs = read_corpus_table(spark, data_dir, "documents").filter(~held_out())
    model = fit_toxicity_classifier(
        train_docs, labels.filter("label = 1"), estimate_prior(labels)
    )
    return _select_predictions(
        model.score(_read_documents(spark, data_dir)), TOXICITY_THRESHOLD
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, and check that its tokens decode to the original text."""
    encoded = encode_and_verify(
        _read_documents(spark, data_dir), load_production_vocabulary()
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
