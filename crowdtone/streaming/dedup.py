"""Streaming deduplication of posts and messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crowdtone.operators.hot_keys import deduplicate_locally
from crowdtone.operators.messages import decode_posts, deduplicate_messages
from crowdtone.schemas import MESSAGE_KEY, MESSAGE_ORDER, POST_SCHEMA, POST_COLUMNS
from crowdtone.settings import DAY, HOUR
from crowdtone.sinks.batch_log import BatchLog
from crowdtone.streaming.job import BatchHandler, ResultReader, StreamJob

_MESSAGE_KEY_EXPR = f"concat_ws(' ', {', '.join(MESSAGE_KEY)})"


def deduplication_job(
    stream: DataFrame,
    key: str,
    order: Sequence[str],
    handler: BatchHandler,
    folder: str,
    read_result: ResultReader,
) -> StreamJob:
    """Build a job that passes the first row per key to `handler`, in the batch where it arrives.

    `key` is a SQL expression, and `order` lists the sort columns. `dropDuplicates` alone would keep
    an arbitrary row within a batch. Each row is therefore paired with a key-only marker row, which
    the state store emits once per key. If a batch contains a key's marker, the first row sorted
    after it is new. The source is read once, and the state holds keys and sort values but no text.
    """
    keyed_df = deduplicate_locally(
        stream.withColumn("_key", expr(key)), ["_key"], order
    )
    sort_key, row = (
        f"struct({', '.join(columns)})" for columns in (order, stream.columns)
    )
    with_markers = keyed_df.selectExpr(
        "_key", f"stack(2, {sort_key}, {row}, NULL, NULL) AS (place, row)"
    )
    deduped_df = with_markers.dropDuplicates(["_key", "place"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window = "OVER (PARTITION BY _key ORDER BY place NULLS FIRST)"
        top_two_df = batch_df.withColumn("turn", expr(f"row_number() {window}")).filter(
            "turn <= 2"
        )
        flagged_df = top_two_df.withColumn(
            "is_new", expr(f"lag(place IS NULL) {window}")
        )
        handler(flagged_df.filter("is_new").select("row.*"), batch_id)

    return StreamJob.per_batch(deduped_df, "append", process_batch, folder, read_result)


def new_messages_job(
    messages: DataFrame, handler: BatchHandler, folder: str, read_result: ResultReader
) -> StreamJob:
    """Build a job that passes each message to `handler` once, dropping redeliveries."""
    return StreamJob.per_batch(
        deduplicate_messages(messages), "append", handler, folder, read_result
    )


def new_posts_job(
    messages: DataFrame,
    handler: BatchHandler,
    folder: str,
    read_result: ResultReader,
    keep_idless: bool = False,
) -> StreamJob:
    """Build a job that decodes messages and passes the first one per post id to `handler`.

    With `keep_idless`, each message without an id is also passed once. Only those retain `payload`.
    """
    posts = decode_posts(messages).withColumn(
        "payload", expr("if(id <> '', NULL, payload)")
    )
    key = f"if(id <> '', 'id ' || id, {_MESSAGE_KEY_EXPR})"
    filtered_posts = posts if keep_idless else posts.filter("id <> ''")
    return deduplication_job(
        filtered_posts, key, MESSAGE_ORDER, handler, folder, read_result
    )


def dedup_posts_job(messages: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends the first message per post id to a table. State never expires."""
    schema = f"{POST_SCHEMA}, partition_no int, offset_no bigint"
    posts_log = BatchLog(messages.sparkSession, f"{folder}/posts", schema)

    def append_batch(posts: DataFrame, batch_id: int) -> None:
        posts_log.append(
            batch_id, posts.select(*POST_COLUMNS, "partition_no", "offset_no")
        )

    return new_posts_job(messages, append_batch, folder, posts_log.read)


def dedup_within_watermark(
    posts: DataFrame, horizon: int = HOUR, max_lateness: int = DAY
) -> DataFrame:
    """Deduplicate posts by id within `horizon` seconds of `sent_at`, using bounded state.

    Duplicates further apart may be kept. Ids stay in state for the allowed lateness, since a late
    post may be a duplicate. A post that lags the latest one by more than both limits is dropped,
    and the job that runs the stream reports it.
    """
    # The watermark starts at the Unix epoch and would treat any timestamp up to then as late.
    event_time = expr("greatest(sent_at, timestamp_seconds(1))")
    return (
        deduplicate_locally(posts, ["id"])
        .withColumn("_clock", event_time)
        .withWatermark("_clock", f"{max(horizon, max_lateness)} seconds")
        .dropDuplicatesWithinWatermark(["id"])
        .drop("_clock")
    )


def dedup_within_horizon_job(
    messages: DataFrame, folder: str, horizon: int = HOUR, max_lateness: int = DAY
) -> StreamJob:
    """Build a job that appends the output of `dedup_within_watermark` to a table."""
    posts = (
        decode_posts(messages).filter("id <> ''").select(*POST_COLUMNS, *MESSAGE_ORDER)
    )
    return StreamJob.appending(
        dedup_within_watermark(posts, horizon, max_lateness), folder, "posts"
    )
