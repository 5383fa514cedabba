"""Idempotent publishing of archived posts to the post topic, deduplicated by id across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, current_timestamp, expr

from crowdtone.operators.messages import encode_posts
from crowdtone.operators.ordering import with_position
from crowdtone.operators.posts import normalize_archive, filter_unseen_posts
from crowdtone.sinks.batch_log import BatchLog
from crowdtone.sinks.producer import Producer
from crowdtone.sources.topics import Topic


def publish_archive(
    records: DataFrame,
    topic: Topic,
    folder: str,
    order: Sequence[str] = ("seq",),
    published: DataFrame | None = None,
    round_size: int = 100,
    producer_id: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Publish posts not yet in the ledger and return them with `sent_no` and `round_no`.

    Each batch is written to an outbox before sending and recorded in the ledger once fully sent.
    If an outbox batch has no ledger entry, the next run completes that batch first.

    Args:
        records: Raw archive records, with all fields as strings.
        folder: Directory that persists the outbox and ledger between runs.
        order: Columns that sort the records into file order.
        published: The `id` of posts already published elsewhere. These are added to the ledger.
        round_size: Number of consecutive posts that share a `round_no`.
        producer_id: Must be unique among the topic's producers.
        limit: Maximum number of new posts to publish. The rest are left for later runs.
    """
    if round_size < 1:
        raise ValueError("the round size must be at least 1")
    producer = Producer(topic, folder, producer_id)
    posts = normalize_archive(records, order)
    outbox_schema = (
        f"{posts.schema.toNullable().toDDL()}, sent_no bigint, round_no bigint"
    )
    outbox = BatchLog(records.sparkSession, f"{folder}/outbox", outbox_schema)
    ledger = BatchLog(
        records.sparkSession, f"{folder}/ledger", "id string, ingested_at timestamp"
    )

    def publish_batch(batch_id: int, ordered_posts: DataFrame) -> None:
        producer.send(encode_posts(ordered_posts), batch_id)
        ids = outbox.read(batch_id).select("id")
        if published is not None:
            ids = ids.union(
                filter_unseen_posts(published.select("id").distinct(), ledger.read())
            )
        ledger.append(batch_id, ids.withColumn("ingested_at", current_timestamp()))

    batch_id = len(outbox.batches())
    if len(ledger.batches()) < batch_id:
        publish_batch(batch_id - 1, outbox.read(batch_id - 1).orderBy("sent_no"))

    seen_ids = ledger.read().select("id")
    if published is not None:
        seen_ids = seen_ids.union(published.select("id"))
    pending_posts = filter_unseen_posts(posts, seen_ids)
    if limit is not None:
        pending_posts = pending_posts.orderBy(*order).limit(limit)
    batch = with_position(pending_posts, [asc(column) for column in order], "sent_no")
    outbox.append(
        batch_id,
        batch.withColumn("round_no", expr(f"(sent_no - 1) div {round_size} + 1")),
    )
    publish_batch(batch_id, batch)
    return outbox.read(batch_id)
