"""Streaming jobs run as backfills over the stored tables.

Most read their table in place. Historical data is split into loads first only when it must arrive
in order across multiple micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from crowdtone.functions.times import timestamp_to_utc_date
from crowdtone.operators.posts import filter_community, filter_keyword
from crowdtone.plans import inputs
from crowdtone.session import work_folder
from crowdtone.settings import AGGREGATE_TOPIC, POST_TOPIC
from crowdtone.sources.backfill import (
    BackfillSource,
    OrderedBackfill,
    InPlaceBackfill,
    prepare_ordered_backfill,
)
from crowdtone.sources.tables import read_table
from crowdtone.sources.topics import LoggedTopic, filter_topic
from crowdtone.streaming import alerts, dedup, ingest, revisions, sentiment, windows
from crowdtone.streaming.job import backfill_concurrently


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each post from the watched community once and return the messages."""
    return _run_ingest_job(spark, data_dir, keyword=None)


def keyword_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each keyword-matching post in the watched community once and return the messages."""
    return _run_ingest_job(spark, data_dir, inputs.WATCHED_KEYWORD)


def sentiment_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the post topic and return the latest published totals for each organisation."""
    source = _messages_in_send_order(spark, data_dir)
    job = sentiment.sentiment_job(
        _post_topic(source),
        inputs.create_topic(spark, AGGREGATE_TOPIC),
        work_folder(spark, "sentiment"),
        inputs.load_rule_based_scorer(spark, data_dir),
    )
    return job.backfill(source).drop("producer_id")


def partition_worker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a worker on each of two topic partitions and return their latest published totals."""
    source = InPlaceBackfill(spark, data_dir, "post_messages")
    post_topic = _post_topic(source)
    aggregate_topic = inputs.create_topic(spark, AGGREGATE_TOPIC)
    scorer = inputs.load_rule_based_scorer(spark, data_dir)
    workers = [
        sentiment.sentiment_job(
            post_topic,
            aggregate_topic,
            work_folder(spark, "worker"),
            scorer,
            [partition],
        )
        for partition in (0, 1)
    ]
    backfill_concurrently(workers, [source])
    return workers[0].result()


def report_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the aggregate topic and return the latest report."""
    return _run_report_job(spark, data_dir, increments=False)


def report_increments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report by summing all aggregate messages, for workers that publish increments."""
    return _run_report_job(spark, data_dir, increments=True)


def digest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all messages on the aggregate topic and return the latest company digest."""
    aliases = read_table(spark, data_dir, "company_aliases")
    return _run_report_job(spark, data_dir, increments=True, aliases=aliases)


def topic_to_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the post topic and return the latest report, enriched with company names."""
    source = _messages_in_send_order(spark, data_dir)
    job = sentiment.topic_to_advice_job(
        _post_topic(source),
        work_folder(spark, "live-advice"),
        inputs.load_rule_based_scorer(spark, data_dir),
        read_table(spark, data_dir, "company_aliases"),
    )
    return job.backfill(source)


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by post id, keeping the first message."""
    source = _messages_in_send_order(spark, data_dir)
    job = dedup.dedup_posts_job(
        _post_topic(source).stream(), work_folder(spark, "dedup")
    )
    return job.backfill(source)


def stream_dedup_with_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate posts that are resent within an hour."""
    source = _messages_in_send_order(spark, data_dir)
    folder = work_folder(spark, "dedup-horizon")
    job = dedup.dedup_within_horizon_job(
        _post_topic(source).stream(), folder, max_lateness=0
    )
    return job.backfill(source).selectExpr(
        "partition_no", "offset_no", "id", "unix_millis(sent_at) AS sent_ms"
    )


def stream_batch_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisations per micro-batch, where each batch holds one day of messages."""
    day = unix_date(timestamp_to_utc_date("sent_at"))
    source = OrderedBackfill(inputs.post_messages(spark, data_dir), day)
    folder = work_folder(spark, "leaderboards")
    scorer = inputs.load_rule_based_scorer(spark, data_dir)
    return windows.leaderboards_job(
        _post_topic(source).stream(), folder, scorer
    ).backfill(source)


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly sentiment totals per organisation, windowed by post creation time."""
    source = _messages_in_send_order(spark, data_dir)
    job = windows.hourly_sentiment_job(
        _post_topic(source).stream(),
        work_folder(spark, "hourly"),
        inputs.load_rule_based_scorer(spark, data_dir),
    )
    return job.backfill(source)


def stream_sliding_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advice over seven-day sliding windows of tagged posts."""
    source = InPlaceBackfill(spark, data_dir, "tagged_posts")
    job = windows.sliding_advice_job(source.stream(), work_folder(spark, "sliding"))
    return job.backfill(source)


def stream_mention_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of tagged posts per organisation, using sessions with a one-hour gap."""
    source = InPlaceBackfill(spark, data_dir, "tagged_posts")
    job = windows.mention_bursts_job(source.stream(), work_folder(spark, "bursts"))
    return job.backfill(source)


def stream_advice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each tagged post that changes an organisation's advice."""
    unused_columns = ("title", "selftext", "logits", "tagged_at")
    source = prepare_ordered_backfill(
        spark, data_dir, "tagged_posts", "post_no", lambda df: df.drop(*unused_columns)
    )
    job = alerts.advice_alerts_job(
        source.stream(), work_folder(spark, "alerts"), inputs.WEIGHTING
    )
    return job.backfill(source)


def stream_revised_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sentiment totals using the latest version of each polled post."""
    source = InPlaceBackfill(spark, data_dir, "feed_polls")
    scorer = inputs.load_rule_based_scorer(spark, data_dir)
    job = revisions.revised_totals_job(
        source.stream(), work_folder(spark, "revised"), scorer
    )
    return job.backfill(source)


def stream_feed_topic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feed polls on post id to topic messages sent within an hour of the poll."""
    poll_source, message_source = (
        InPlaceBackfill(spark, data_dir, name)
        for name in ("feed_polls", "post_messages")
    )
    messages = _post_topic(message_source).stream()
    job = ingest.feed_topic_match_job(
        poll_source.stream(), messages, work_folder(spark, "match")
    )
    return job.backfill(poll_source, message_source)


def _run_ingest_job(
    spark: SparkSession, data_dir: str, keyword: str | None
) -> DataFrame:
    def filter_watched_polls(polls: DataFrame) -> DataFrame:
        return filter_keyword(
            filter_community(polls, inputs.WATCHED_COMMUNITY), keyword
        )

    source = prepare_ordered_backfill(
        spark, data_dir, "feed_polls", "fetch_id", filter_watched_polls
    )
    job = ingest.feed_ingest_job(
        source.stream(),
        inputs.create_topic(spark, POST_TOPIC),
        work_folder(spark, "ingest"),
        inputs.WATCHED_COMMUNITY,
        keyword,
    )
    return inputs.decode_published_posts(job.backfill(source))


def _run_report_job(
    spark: SparkSession,
    data_dir: str,
    increments: bool,
    aliases: DataFrame | None = None,
) -> DataFrame:
    source = InPlaceBackfill(spark, data_dir, "aggregate_messages")
    topic = LoggedTopic(source.stream(), AGGREGATE_TOPIC)
    folder = work_folder(spark, "report")
    job = sentiment.report_job(topic, folder, increments=increments, aliases=aliases)
    return job.backfill(source)


def _messages_in_send_order(spark: SparkSession, data_dir: str) -> BackfillSource:
    def filter_post_topic(messages: DataFrame) -> DataFrame:
        return filter_topic(messages, POST_TOPIC)

    return prepare_ordered_backfill(
        spark, data_dir, "post_messages", "unix_micros(sent_at)", filter_post_topic
    )


def _post_topic(source: BackfillSource) -> LoggedTopic:
    return LoggedTopic(source.stream(), POST_TOPIC)
