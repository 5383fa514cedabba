"""Hourly, daily and sliding-window sentiment aggregations, and mention burst detection.

None of these jobs sets a watermark, so a late post still updates the window it belongs to.
"""

from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame

from crowdtone.folders import Folder
from crowdtone.functions.advice import advice
from crowdtone.functions.times import timestamp_to_utc_date, end_of_day
from crowdtone.operators.bursts import aggregate_burst_buckets, merge_burst_buckets
from crowdtone.operators.history import hourly_sentiment, sliding_sentiment
from crowdtone.operators.messages import decode_posts
from crowdtone.operators.ordering import first_per_key
from crowdtone.operators.report import rank_entities
from crowdtone.operators.scoring import Scorer, explode_tagged_mentions
from crowdtone.operators.totals import add_totals, entity_sentiment
from crowdtone.schemas import TOTALS_SCHEMA
from crowdtone.session import materialize
from crowdtone.settings import HOUR, AdviceRule, Weighting
from crowdtone.sinks.kept_table import VersionedTable
from crowdtone.sources.tables import read_paths
from crowdtone.streaming.dedup import new_messages_job, new_posts_job
from crowdtone.streaming.job import StreamJob

_LEADERBOARD_SCHEMA = f"batch_day date, {TOTALS_SCHEMA}, position bigint"


def hourly_sentiment_job(messages: DataFrame, folder: str, scorer: Scorer) -> StreamJob:
    """Maintain totals per organisation and post creation hour, deduplicating by post id."""
    merge_totals = partial(add_totals, by=["hour_start", "entity"])
    table = VersionedTable(
        messages.sparkSession,
        f"{folder}/hours",
        f"hour_start bigint, {TOTALS_SCHEMA}",
        merge_totals,
    )

    def upsert(posts: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, hourly_sentiment(posts, scorer))

    return new_posts_job(messages, upsert, folder, table.read)


def leaderboards_job(
    messages: DataFrame, folder: str, scorer: Scorer, show: int = 3
) -> StreamJob:
    """Maintain a daily leaderboard of organisations and print the top `show` entries.

    Messages are grouped by UTC send date (`batch_day`) and weighted as of the end of that day.
    Days need not align with triggers: a trigger may cover several days or part of one. Each day
    has its own table, so a trigger opens only the tables for its days and prints each of them.
    """
    spark = messages.sparkSession
    base_dir = Folder(spark, f"{folder}/leaderboards")
    merge_totals = partial(add_totals, by=["batch_day", "entity"])

    @cache
    def get_daily_table(day: str) -> VersionedTable:
        return VersionedTable(spark, base_dir / day, _LEADERBOARD_SCHEMA, merge_totals)

    def update_leaderboards(batch: DataFrame, batch_id: int) -> None:
        posts = decode_posts(batch).withColumn(
            "batch_day", timestamp_to_utc_date("sent_at")
        )
        mentions = scorer.mentions(posts, as_of=end_of_day("batch_day"))
        batch_totals = materialize(entity_sentiment(mentions, by=["batch_day"]))
        for (day,) in sorted(batch_totals.select("batch_day").distinct().collect()):
            table = get_daily_table(str(day))
            totals = batch_totals.filter(f"batch_day = DATE'{day}'")
            if batch_id > table.version:
                if table.paths():
                    totals = merge_totals(totals.union(table.read().drop("position")))
                table.replace(batch_id, rank_entities(totals))
            if show:
                table.read().orderBy("position").show(show, truncate=False)

    def read_leaderboards() -> DataFrame:
        tables = (
            VersionedTable(spark, base_dir / day, _LEADERBOARD_SCHEMA, merge_totals)
            for day in base_dir.names()
        )
        return read_paths(
            spark,
            [path for table in tables for path in table.paths()],
            _LEADERBOARD_SCHEMA,
        )

    return new_messages_job(messages, update_leaderboards, folder, read_leaderboards)


def sliding_advice_job(
    tagged_posts: DataFrame,
    folder: str,
    weighting: Weighting = Weighting(),
    rule: AdviceRule = AdviceRule(),
    window_days: int = 7,
) -> StreamJob:
    """Maintain totals and advice over `window_days`-day windows sliding daily, so old posts age out."""
    windowed_advice = (
        sliding_sentiment(
            explode_tagged_mentions(tagged_posts, weighting), weighting, window_days
        )
        .filter(f"mentions >= {rule.min_mentions}")
        .withColumn("advice", advice(rule))
    )
    return _upsert_aggregate_job(
        windowed_advice, "first_day, entity", folder, "windows"
    )


def mention_bursts_job(
    tagged_posts: DataFrame, folder: str, max_gap: int = HOUR, min_posts: int = 2
) -> StreamJob:
    """Sessionise each organisation's posts into bursts with gaps of at most `max_gap` seconds.

    The job stores time buckets, which late posts can only extend, and merges them on read.
    """
    bucket_job = _upsert_aggregate_job(
        aggregate_burst_buckets(tagged_posts, max_gap), "entity, cell", folder, "cells"
    )
    return replace(
        bucket_job,
        result=lambda: merge_burst_buckets(bucket_job.result(), max_gap, min_posts),
    )


def _upsert_aggregate_job(
    aggregate: DataFrame, key: str, folder: str, table_name: str
) -> StreamJob:
    """Upsert a streaming aggregate by `key`, treating the row with the most `mentions` as latest."""
    get_latest = partial(first_per_key, key=key, order="mentions DESC")
    schema = aggregate.schema.toNullable().toDDL()
    table = VersionedTable(
        aggregate.sparkSession, f"{folder}/{table_name}", schema, get_latest
    )

    def upsert(updates: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, updates)

    return StreamJob.per_batch(aggregate, "update", upsert, folder, table.read)
