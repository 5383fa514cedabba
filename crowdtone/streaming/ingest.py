"""Ingest the polled feed into the post topic and reconcile polls with published messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from crowdtone.operators.hot_keys import deduplicate_by_keys
from crowdtone.operators.messages import (
    decode_posts,
    encode_posts,
    get_message_key_columns,
)
from crowdtone.operators.posts import filter_community, filter_keyword, normalize_feed
from crowdtone.schemas import POST_COLUMNS
from crowdtone.settings import HOUR
from crowdtone.sinks.producer import Producer
from crowdtone.sources.topics import Topic
from crowdtone.streaming.dedup import deduplication_job
from crowdtone.streaming.job import StreamJob


def feed_ingest_job(
    polls: DataFrame,
    topic: Topic,
    folder: str,
    community: str,
    keyword: str | None = None,
    producer_id: str | None = None,
) -> StreamJob:
    """Deduplicate a community's posts by id and publish the first polled version of each.

    If `keyword` is set, the first version containing it is published, which may be a later edit.
    """
    producer = Producer(topic, folder, producer_id)

    def publish_batch(posts: DataFrame, batch_id: int) -> None:
        producer.send(encode_posts(posts), batch_id)

    filtered = filter_keyword(
        filter_community(normalize_feed(polls), community), keyword
    )
    posts = filtered.select(*POST_COLUMNS, "fetch_id")
    return deduplication_job(
        posts, "id", ["fetch_id"], publish_batch, folder, topic.read
    )


def match_polls_to_messages(
    polls: DataFrame, messages: DataFrame, tolerance: int = HOUR
) -> DataFrame:
    """Join polls to messages for the same post sent up to `tolerance` seconds before or after.

    Supports batch and streaming DataFrames. The join key includes a time bucket to limit skew: a
    post polled all year is compared only with rows close in time and is spread across tasks.
    """
    unique_polls = deduplicate_by_keys(
        polls.filter("id <> ''").selectExpr(
            "fetch_id", "fetched_at", "id", "score AS polled_score"
        ),
        ["fetch_id", "fetched_at"],
    )
    dedup_keys = [*get_message_key_columns(messages), "sent_at"]
    posts = decode_posts(messages).filter("id <> ''")
    sent = deduplicate_by_keys(
        posts.selectExpr(*dedup_keys, "id AS sent_id", "score"), dedup_keys
    )

    # Buckets are twice as wide as the tolerance, so a message's matches span at most two buckets.
    bucket_expr = f"floor((unix_seconds({{}}) + {{}}) / {2 * tolerance})".format
    unique_polls = unique_polls.withColumn(
        "poll_slot", expr(bucket_expr("fetched_at", 0))
    )
    buckets = f"sequence({bucket_expr('sent_at', -tolerance)}, {bucket_expr('sent_at', tolerance)})"
    sent = sent.withColumn("slot", explode(expr(buckets)))
    interval = f"INTERVAL {tolerance} SECONDS"
    join_condition = f"""
        id = sent_id AND poll_slot = slot
        AND sent_at >= fetched_at - {interval} AND sent_at <= fetched_at + {interval}
    """
    return unique_polls.join(sent, expr(join_condition)).selectExpr(
        "fetch_id",
        "partition_no",
        "offset_no",
        "id",
        "(unix_micros(sent_at) - unix_micros(fetched_at)) / 1e6 AS delay_seconds",
        "bigint(score) - polled_score AS score_change",
    )


def feed_topic_match_job(
    polls: DataFrame,
    messages: DataFrame,
    folder: str,
    tolerance: int = HOUR,
    max_lateness: int | None = None,
) -> StreamJob:
    """Append the output of `match_polls_to_messages` to a table.

    Join state is retained indefinitely by default. Setting `max_lateness` adds a watermark that
    bounds the state and drops rows more than that many seconds behind the latest event time.
    """
    if max_lateness is not None:
        polls = polls.withWatermark("fetched_at", f"{max_lateness} seconds")
        messages = messages.withWatermark("sent_at", f"{max_lateness} seconds")
    return StreamJob.appending(
        match_polls_to_messages(polls, messages, tolerance), folder, "pairs"
    )
