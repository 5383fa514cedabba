"""Queries on the post and aggregate logs: decoding, encoding, and merging worker totals."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.jobs.reports import write_company_digest, write_report_text
from crowdtone.operators import merging
from crowdtone.operators.messages import (
    decode_aggregates,
    decode_posts,
    deduplicate_messages,
    encode_aggregates,
)
from crowdtone.plans import inputs
from crowdtone.schemas import POST_COLUMNS, TOTAL_COLUMNS
from crowdtone.session import work_folder
from crowdtone.settings import AGGREGATE_TOPIC
from crowdtone.sources.tables import read_table


def decode_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages on the post topic and decode them into the seven post columns."""
    messages = deduplicate_messages(inputs.post_messages(spark, data_dir))
    return decode_posts(messages).select("partition_no", "offset_no", *POST_COLUMNS)


def decode_aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate aggregate messages and return one row of totals per valid entry."""
    return inputs.load_aggregate_entries(spark, data_dir, once=True)


def encode_aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the labelled posts' totals, then read back and decode the messages."""
    topic = inputs.create_topic(spark, AGGREGATE_TOPIC)
    topic.publish(
        encode_aggregates(inputs.load_model_totals(spark, data_dir)), "tagged-posts", 0
    )
    messages = topic.read().selectExpr("topic", "payload", "string(payload) AS sent")
    return decode_aggregates(messages).selectExpr(
        "entity", *TOTAL_COLUMNS, "topic", "sent AS payload"
    )


def merge_aggregates_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all aggregate messages per entity, treating each as an increment."""
    return merging.merge_sum(inputs.load_aggregate_entries(spark, data_dir, once=True))


def merge_aggregates_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest running total from each worker, per entity."""
    return merging.merge_latest(inputs.load_aggregate_entries(spark, data_dir))


def snapshot_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch increments from each worker's running totals."""
    return merging.compute_snapshot_increments(
        inputs.load_aggregate_entries(spark, data_dir)
    )


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how double counting running totals would affect each entity's count and advice."""
    return merging.double_count_audit(
        inputs.load_aggregate_entries(spark, data_dir, once=True)
    )


def report_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report of the merged totals and return its lines."""
    return write_report_text(
        merge_aggregates_latest(spark, data_dir), work_folder(spark, "report")
    )


def company_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of the merged totals, then Buy, Hold and Sell lists of its companies."""
    return write_company_digest(
        merge_aggregates_latest(spark, data_dir),
        read_table(spark, data_dir, "company_aliases"),
        work_folder(spark, "digest"),
    ).drop("mentions")
