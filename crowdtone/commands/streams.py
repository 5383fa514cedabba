"""Streaming commands that consume a topic or landing directory. Each returns an unstarted job."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from crowdtone.commands import options
from crowdtone.commands.options import (
    AGGREGATE_TOPIC_OPTIONS,
    ALIASES_OPTION,
    OUT_OPTION,
    POST_TOPIC_OPTIONS,
    PRODUCER_ID_OPTION,
    option,
)
from crowdtone.settings import AGGREGATE_TOPIC, DAY, HOUR
from crowdtone.sources.tables import read_with_table_schema
from crowdtone.streaming import ingest, windows
from crowdtone.streaming.alerts import advice_alerts_job
from crowdtone.streaming.dedup import dedup_posts_job, dedup_within_horizon_job
from crowdtone.streaming.job import StreamJob
from crowdtone.streaming.revisions import revised_totals_job
from crowdtone.streaming.sentiment import report_job, sentiment_job, topic_to_advice_job

_stream_command = partial(
    options.command,
    OUT_OPTION,
    option("--once", action="store_true", help="stop after what has arrived so far"),
    option("--interval", default="20 seconds", help="time between batches"),
    option("--batch-limit", type=int, help="most files or Kafka messages per batch"),
    option(
        "--export", help="do not run; copy the job's current result to EXPORT/COMMAND"
    ),
)
_FEED = (
    option("--feed", required=True, help="folder in which polls land, in order"),
    options.INPUT_FORMAT_OPTION,
)
_TAGGED = (
    option(
        "--tagged", required=True, help="folder in which labelled posts land, in order"
    ),
    options.INPUT_FORMAT_OPTION,
)


@_stream_command(
    *_FEED,
    POST_TOPIC_OPTIONS,
    PRODUCER_ID_OPTION,
    option("--community", required=True),
    option("--keyword", help="publish only posts that hold it"),
)
def feed_ingest(spark: SparkSession, args: Namespace) -> StreamJob:
    """Publish one community's polled posts to the post topic."""
    polls = options.landed(spark, args, args.feed, "feed_polls")
    topic = options.topic(spark, args)
    return ingest.feed_ingest_job(
        polls, topic, args.out, args.community, args.keyword, args.producer_id
    )


@_stream_command(
    POST_TOPIC_OPTIONS,
    PRODUCER_ID_OPTION,
    options.scorer_options,
    option("--results-topic", default=AGGREGATE_TOPIC),
    option(
        "--partitions",
        type=int,
        nargs="*",
        help="read only these, counting every message",
    ),
    option(
        "--every-message",
        action="store_true",
        help="count a post each time that it is sent",
    ),
    option(
        "--publish-all",
        action="store_true",
        help="also publish totals that have not changed",
    ),
    option(
        "--show", type=int, default=10, help="leading organisations to print per batch"
    ),
)
def sentiment(spark: SparkSession, args: Namespace) -> StreamJob:
    """Score the post topic and publish running totals."""
    return sentiment_job(
        options.topic(spark, args),
        options.topic(spark, args, args.results_topic),
        args.out,
        options.build_scorer(spark, args),
        args.partitions,
        args.producer_id,
        unique_ids=not (args.every_message or args.partitions),
        publish_all=args.publish_all,
        show=args.show,
    )


@_stream_command(
    AGGREGATE_TOPIC_OPTIONS,
    options.rule_options,
    options.INCREMENTS_OPTION,
    option(
        "--aliases",
        help="Parquet table of company_alias and company; also keep the digest",
    ),
)
def report(spark: SparkSession, args: Namespace) -> StreamJob:
    """Merge the published totals and keep the report and optional digest up to date."""
    aliases = (
        read_with_table_schema(spark, args.aliases, "company_aliases")
        if args.aliases
        else None
    )
    topic = options.topic(spark, args)
    return report_job(topic, args.out, options.rule(args), args.increments, aliases)


@_stream_command(
    POST_TOPIC_OPTIONS, ALIASES_OPTION, options.scorer_options, options.rule_options
)
def live_advice(spark: SparkSession, args: Namespace) -> StreamJob:
    """Continuously update the report directly from the post topic."""
    post_topic = options.topic(spark, args)
    scorer = options.build_scorer(spark, args)
    aliases = read_with_table_schema(spark, args.aliases, "company_aliases")
    return topic_to_advice_job(
        post_topic, args.out, scorer, aliases, options.rule(args)
    )


@_stream_command(
    POST_TOPIC_OPTIONS,
    option(
        "--horizon",
        type=int,
        help="suppress repeats within these seconds; default: for good",
    ),
    option(
        "--max-lateness",
        type=int,
        default=DAY,
        help="seconds of lag that a horizon allows",
    ),
)
def dedup(spark: SparkSession, args: Namespace) -> StreamJob:
    """Deduplicate posts from the topic and append them to a table."""
    messages = options.topic(spark, args).stream()
    if args.horizon:
        return dedup_within_horizon_job(
            messages, args.out, args.horizon, args.max_lateness
        )
    return dedup_posts_job(messages, args.out)


@_stream_command(POST_TOPIC_OPTIONS, options.scorer_options)
def hourly(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain hourly sentiment totals per organisation, by post creation time."""
    messages = options.topic(spark, args).stream()
    return windows.hourly_sentiment_job(
        messages, args.out, options.build_scorer(spark, args)
    )


@_stream_command(
    POST_TOPIC_OPTIONS,
    options.scorer_options,
    option("--show", type=int, default=10, help="rows per day"),
)
def leaderboards(spark: SparkSession, args: Namespace) -> StreamJob:
    """Rank the organisations in each day's messages."""
    messages = options.topic(spark, args).stream()
    return windows.leaderboards_job(
        messages, args.out, options.build_scorer(spark, args), args.show
    )


@_stream_command(*_FEED, options.scorer_options)
def revised_totals(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain totals that reflect vote changes, edits and deletions."""
    polls = options.landed(spark, args, args.feed, "feed_polls")
    return revised_totals_job(polls, args.out, options.build_scorer(spark, args))


@_stream_command(
    *_FEED,
    POST_TOPIC_OPTIONS,
    option(
        "--within", type=int, default=HOUR, help="most seconds between poll and message"
    ),
    option(
        "--max-lateness",
        type=int,
        help="seconds to wait for late rows; default: for good",
    ),
)
def match_feed(spark: SparkSession, args: Namespace) -> StreamJob:
    """Join feed polls to topic messages for the same post."""
    polls = options.landed(spark, args, args.feed, "feed_polls")
    messages = options.topic(spark, args).stream()
    return ingest.feed_topic_match_job(
        polls, messages, args.out, args.within, args.max_lateness
    )


@_stream_command(
    *_TAGGED,
    options.weighting_options,
    options.rule_options,
    option("--days", type=int, default=7, help="length of a window"),
)
def sliding_advice(spark: SparkSession, args: Namespace) -> StreamJob:
    """Compute advice over sliding windows with a one-day slide interval."""
    tagged_posts = options.landed(spark, args, args.tagged, "tagged_posts")
    weighting = options.weighting(args)
    rule = options.rule(args)
    return windows.sliding_advice_job(
        tagged_posts, args.out, weighting, rule, args.days
    )


@_stream_command(
    *_TAGGED, option("--max-pause", type=int, default=HOUR, help="in seconds")
)
def bursts(spark: SparkSession, args: Namespace) -> StreamJob:
    """Detect bursts of posts about an organisation."""
    tagged_posts = options.landed(spark, args, args.tagged, "tagged_posts")
    return windows.mention_bursts_job(tagged_posts, args.out, args.max_pause)


@_stream_command(*_TAGGED, options.weighting_options, options.rule_options)
def alerts(spark: SparkSession, args: Namespace) -> StreamJob:
    """Append an alert whenever a post changes an organisation's advice."""
    tagged_posts = options.landed(spark, args, args.tagged, "tagged_posts")
    return advice_alerts_job(
        tagged_posts, args.out, options.weighting(args), options.rule(args)
    )
