"""Batch commands that run once over stored data."""

from argparse import Namespace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crowdtone.commands import options
from crowdtone.commands.options import (
    AGGREGATE_TOPIC_OPTIONS,
    ALIASES_OPTION,
    OUT_OPTION,
    POST_TOPIC_OPTIONS,
    PRODUCER_ID_OPTION,
    command,
    option,
)
from crowdtone.inference.models import chat_model
from crowdtone.inference.narrative import write_narrative
from crowdtone.jobs.archive import publish_archive
from crowdtone.jobs.backtests import run_backtest, run_portfolio
from crowdtone.jobs.datasets import store_daily_sentiment, store_scored_posts
from crowdtone.jobs.quarantine import quarantine_messages, validate_model_output
from crowdtone.jobs.reports import run_advice_pipeline, write_company_digest
from crowdtone.jobs.upserts import CurrentPosts, DecayedTotals
from crowdtone.operators.market import HORIZONS, generate_company_signals
from crowdtone.operators.merging import (
    merge_sum,
    get_latest_with_unattributed,
    drop_unattributed_with_warning,
)
from crowdtone.operators.messages import decode_aggregates, deduplicate_messages
from crowdtone.operators.posts import combine_sources, normalize_archive
from crowdtone.operators.scoring import explode_tagged_mentions
from crowdtone.operators.totals import add_totals
from crowdtone.plans.catalog import QUERIES
from crowdtone.session import materialize
from crowdtone.sinks.outputs import save_table
from crowdtone.sources.csv_archive import read_archive_csv
from crowdtone.sources.tables import read_with_table_schema

_FEED = option("--feed", required=True, help="Parquet table of polls")
_ARCHIVE = option("--archive", required=True, help="Parquet table of archive records")
_TAGGED = option("--tagged", required=True, help="Parquet table of labelled posts")


@command(
    option(
        "name", choices=QUERIES, metavar="NAME", help="one of those that `list` shows"
    ),
    option("--data", required=True, help="folder of the input tables"),
    option(
        "--out", help="store the result in OUT/NAME instead of showing its first rows"
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.out:
        save_table(result, args.out, args.name)
    else:
        result.show(truncate=60)


@command(OUT_OPTION, _FEED, _ARCHIVE, options.scorer_options, options.rule_options)
def advice(spark: SparkSession, args: Namespace) -> None:
    """Write the report from a feed and an archive in one run."""
    scorer = options.build_scorer(spark, args)
    rule = options.rule(args)
    run_advice_pipeline(
        _read_polls(spark, args),
        _read_archive_records(spark, args),
        args.out,
        scorer,
        rule,
    )


@command(
    OUT_OPTION,
    POST_TOPIC_OPTIONS,
    PRODUCER_ID_OPTION,
    option(
        "--archive",
        required=True,
        help="CSV files, or a Parquet table of archive records",
    ),
    option("--format", choices=("csv", "parquet"), default="csv"),
    option("--ledger", help="Parquet table of ids that were published before"),
    option("--round-size", type=int, default=100),
    option("--limit", type=int, help="publish only so many posts in this run"),
)
def archive_ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the archived posts that are not yet on the post topic."""
    if args.format == "csv":
        records = read_archive_csv(spark, args.archive)
        order_cols = ["file", "record_no"]
    else:
        records = _read_archive_records(spark, args)
        order_cols = ["seq"]
    published_ids = (
        read_with_table_schema(spark, args.ledger, "ingested_ids")
        if args.ledger
        else None
    )
    topic = options.topic(spark, args)
    publish_archive(
        records,
        topic,
        args.out,
        order_cols,
        published_ids,
        args.round_size,
        args.producer_id,
        args.limit,
    )


@command(
    OUT_OPTION,
    AGGREGATE_TOPIC_OPTIONS,
    ALIASES_OPTION,
    options.INCREMENTS_OPTION,
    options.rule_options,
)
def digest(spark: SparkSession, args: Namespace) -> None:
    """Write the report and Buy, Hold and Sell lists for entities that match known companies."""
    aliases = read_with_table_schema(spark, args.aliases, "company_aliases")
    write_company_digest(
        _read_published_totals(spark, args), aliases, args.out, options.rule(args)
    )


@command(
    OUT_OPTION,
    AGGREGATE_TOPIC_OPTIONS,
    options.INCREMENTS_OPTION,
    options.rule_options,
    option(
        "--chat-url",
        required=True,
        help="a chat-completions endpoint; it is sent the report",
    ),
    option("--chat-model", required=True),
    option(
        "--key-variable",
        help="environment variable of the executors that holds the API key",
    ),
)
def narrative(spark: SparkSession, args: Namespace) -> None:
    """Write the report and an LLM-generated explanation of it."""
    load_model = partial(chat_model, args.chat_url, args.chat_model, args.key_variable)
    write_narrative(
        _read_published_totals(spark, args), args.out, load_model, options.rule(args)
    )


@command(OUT_OPTION, _ARCHIVE, options.scorer_options)
def score(spark: SparkSession, args: Namespace) -> None:
    """Store each archived post with its text, entities, sentiment and weight."""
    posts = normalize_archive(_read_archive_records(spark, args))
    store_scored_posts(posts, args.out, options.build_scorer(spark, args))


@command(
    OUT_OPTION,
    _FEED,
    _ARCHIVE,
    options.scorer_options,
    option("--day", type=date.fromisoformat, help="replace only this day"),
)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Store every organisation's totals per day."""
    posts = combine_sources(
        _read_polls(spark, args), _read_archive_records(spark, args)
    )
    store_daily_sentiment(posts, args.out, options.build_scorer(spark, args), args.day)


@command(OUT_OPTION, _FEED)
def current_posts(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of feed polls into the table holding each post's latest state."""
    CurrentPosts(spark, args.out).apply(_read_polls(spark, args))


@command(OUT_OPTION, _TAGGED, options.weighting_options)
def decayed_totals(spark: SparkSession, args: Namespace) -> None:
    """Apply time decay to the stored totals and add unprocessed labelled posts."""
    table = DecayedTotals(spark, args.out, options.weighting(args))
    table.catch_up(read_with_table_schema(spark, args.tagged, "tagged_posts"))


@command(
    OUT_OPTION,
    _TAGGED,
    ALIASES_OPTION,
    options.weighting_options,
    options.rule_options,
    option("--prices", required=True, help="Parquet table of daily closing prices"),
    option("--first-day", type=date.fromisoformat, required=True),
    option("--last-day", type=date.fromisoformat, required=True),
    option(
        "--horizons",
        type=int,
        nargs="+",
        default=HORIZONS,
        help="closes to hold a call for",
    ),
)
def backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest daily signals against subsequent prices, individually and as a portfolio."""
    weighting = options.weighting(args)
    date_range = (args.first_day, args.last_day)
    mentions = explode_tagged_mentions(
        read_with_table_schema(spark, args.tagged, "tagged_posts"), weighting
    )
    aliases = read_with_table_schema(spark, args.aliases, "company_aliases")
    signals = materialize(
        generate_company_signals(
            mentions, aliases, *date_range, weighting, options.rule(args)
        )
    )
    prices = read_with_table_schema(spark, args.prices, "daily_prices")
    save_table(
        run_backtest(signals, prices, args.out, args.horizons), args.out, "backtest"
    )
    save_table(
        run_portfolio(signals, prices, args.out, *date_range), args.out, "portfolio"
    )


@command(OUT_OPTION, POST_TOPIC_OPTIONS)
def check_messages(spark: SparkSession, args: Namespace) -> None:
    """Parse the post topic into typed posts and quarantine invalid messages."""
    quarantine = quarantine_messages(options.topic(spark, args).read(), args.out)
    quarantine.groupBy("reason").count().show()


@command(
    OUT_OPTION,
    _TAGGED,
    option("--strict", action="store_true", help="fail on an unknown tone"),
)
def check_labels(spark: SparkSession, args: Namespace) -> None:
    """Quarantine posts with invalid model labels."""
    tagged_posts = read_with_table_schema(spark, args.tagged, "tagged_posts")
    validate_model_output(tagged_posts, args.out, args.strict).groupBy(
        "fault"
    ).count().show()


def _read_polls(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_with_table_schema(spark, args.feed, "feed_polls")


def _read_archive_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_with_table_schema(spark, args.archive, "archive_posts")


def _read_published_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    messages = options.topic(spark, args).read()
    if args.increments:
        return merge_sum(decode_aggregates(deduplicate_messages(messages)))
    return add_totals(
        drop_unattributed_with_warning(
            materialize(get_latest_with_unattributed(decode_aggregates(messages)))
        )
    )
