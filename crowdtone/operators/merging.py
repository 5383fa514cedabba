"""Merge the totals published by multiple workers.

The input is decoded aggregate messages: totals with `producer_id`, `batch_id` and `offset_no`.
Workers publish running totals, so summing all messages recounts a mention in every later batch.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from crowdtone.functions.advice import advice
from crowdtone.operators.ordering import with_lag
from crowdtone.operators.totals import total_sums
from crowdtone.schemas import TOTAL_COLUMNS
from crowdtone.settings import AdviceRule

logger = logging.getLogger(__name__)

_HAS_PRODUCER_METADATA = "producer_id IS NOT NULL AND batch_id IS NOT NULL"
_RECENCY = "struct(batch_id, offset_no)"


def merge_sum(entries: DataFrame) -> DataFrame:
    """Sum all entries per entity and count its `messages`. Use when entries are increments."""
    return entries.groupBy("entity").agg(*total_sums(), expr("count(*) AS messages"))


def get_latest_per_producer(entries: DataFrame) -> DataFrame:
    """Return the latest totals per producer and entity, ignoring duplicates and late retries."""
    return (
        entries.filter(_HAS_PRODUCER_METADATA)
        .groupBy("producer_id", "entity")
        .agg(*_latest_total_columns(_RECENCY))
    )


def get_latest_with_unattributed(entries: DataFrame) -> DataFrame:
    """Like `get_latest_per_producer`, but group entries missing metadata under a null producer."""
    producer_id = expr(
        f"if({_HAS_PRODUCER_METADATA}, producer_id, NULL) AS producer_id"
    )
    return entries.groupBy(producer_id, "entity").agg(*_latest_total_columns(_RECENCY))


def drop_unattributed_with_warning(latest_totals: DataFrame) -> DataFrame:
    """Drop null-producer rows from stored `get_latest_with_unattributed` output, with a warning."""
    if unattributed_count := latest_totals.filter("producer_id IS NULL").count():
        logger.warning(
            "messages about %d entities have no producer or batch and are left out; "
            "if they hold increments, merge them as such",
            unattributed_count,
        )
    return latest_totals.filter("producer_id IS NOT NULL")


def merge_latest(entries: DataFrame) -> DataFrame:
    """Sum the latest totals per entity and count its `producers`. Use for running totals."""
    return (
        get_latest_per_producer(entries)
        .groupBy("entity")
        .agg(*total_sums(), expr("count(*) AS producers"))
    )


def compute_snapshot_increments(entries: DataFrame) -> DataFrame:
    """Convert running totals to per-batch increments, dropping unchanged rows."""
    key_cols = ("producer_id", "batch_id", "entity")
    snapshots = (
        entries.filter(_HAS_PRODUCER_METADATA)
        .groupBy(*key_cols)
        .agg(*_latest_total_columns("offset_no"))
    )
    totals = f"struct({', '.join(TOTAL_COLUMNS)})"
    with_previous = with_lag(snapshots, ["producer_id", "entity"], "batch_id", totals)
    increments = with_previous.selectExpr(
        *key_cols, *(f"{c} - coalesce(previous.{c}, 0) AS {c}" for c in TOTAL_COLUMNS)
    )
    return increments.filter(" OR ".join(f"{column} <> 0" for column in TOTAL_COLUMNS))


def double_count_audit(
    entries: DataFrame, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Compare the sum of all running totals with the latest totals per entity, in a single pass."""
    per_producer = entries.groupBy("entity", "producer_id").agg(
        *total_sums(),
        *_latest_total_columns(
            f"if({_HAS_PRODUCER_METADATA}, {_RECENCY}, NULL)", "latest_"
        ),
    )
    per_entity = per_producer.groupBy("entity").agg(
        *total_sums("summed_"),
        *(
            expr(f"coalesce(try_sum(latest_{c}), 0) AS latest_{c}")
            for c in TOTAL_COLUMNS
        ),
    )
    min_mentions = rule.min_mentions
    return per_entity.select(
        "entity",
        "summed_mentions",
        "latest_mentions",
        expr("try_divide(summed_mentions, latest_mentions) AS inflation"),
        advice(rule, "summed_").alias("summed_advice"),
        advice(rule, "latest_").alias("latest_advice"),
        expr(
            f"summed_mentions >= {min_mentions} AND latest_mentions < {min_mentions} AS false_entry"
        ),
    )


def _latest_total_columns(order_by: str, prefix: str = "") -> list[Column]:
    return [expr(f"max_by({c}, {order_by}) AS {prefix}{c}") for c in TOTAL_COLUMNS]
