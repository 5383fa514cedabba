"""Data quality queries for source data and model output."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.jobs.quarantine import (
    audit_archive,
    quarantine_messages,
    validate_model_output,
)
from crowdtone.operators import quality
from crowdtone.plans import inputs
from crowdtone.session import work_folder
from crowdtone.sources.tables import read_table


def post_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine post messages that would lose data when decoded, and return the reasons."""
    messages = inputs.post_messages(spark, data_dir)
    return quarantine_messages(
        messages, work_folder(spark, "message-check")
    ).selectExpr(
        "partition_no",
        "offset_no",
        "reason",
        "coalesce(length(payload), 0L) AS payload_bytes",
    )


def archive_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive records and unparseable values by outcome."""
    records = read_table(spark, data_dir, "archive_posts")
    return audit_archive(records, work_folder(spark, "archive-audit"))


def model_output_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine posts with invalid model output and return the validation errors."""
    tagged_posts = read_table(spark, data_dir, "tagged_posts")
    return validate_model_output(tagged_posts, work_folder(spark, "model-check"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile post ids across the feed, archive and topic."""
    return quality.reconcile_sources(
        read_table(spark, data_dir, "feed_polls"),
        read_table(spark, data_dir, "archive_posts"),
        inputs.post_messages(spark, data_dir),
    )


def tone_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate labels from the two tone models and the lexicon classifier."""
    tagged_posts = read_table(spark, data_dir, "tagged_posts")
    return quality.tone_agreement(
        tagged_posts, inputs.load_lexicon_classifier(spark, data_dir)
    )


def name_list_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the name matcher's per-entity precision and recall against the entity model."""
    tagged_posts = read_table(spark, data_dir, "tagged_posts")
    return quality.evaluate_names(
        tagged_posts, inputs.load_name_matcher(spark, data_dir)
    )
