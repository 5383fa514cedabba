"""Streaming jobs that compute running totals from the post topic and refresh the report."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crowdtone.functions.advice import report_order
from crowdtone.operators.companies import advice_digest, match_companies
from crowdtone.operators.merging import (
    get_latest_per_producer,
    get_latest_with_unattributed,
    drop_unattributed_with_warning,
)
from crowdtone.operators.messages import (
    decode_aggregates,
    decode_posts,
    deduplicate_messages,
    encode_aggregates,
)
from crowdtone.operators.report import (
    build_advice_report,
    rank_entities,
    filter_reportable_entities,
)
from crowdtone.operators.scoring import Scorer, explode_org_mentions
from crowdtone.operators.totals import add_totals, entity_sentiment
from crowdtone.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, TOTALS_SCHEMA
from crowdtone.session import cached, materialize
from crowdtone.settings import AdviceRule
from crowdtone.sinks.batch_log import BatchLog
from crowdtone.sinks.kept_table import VersionedTable
from crowdtone.sinks.outputs import (
    DIGEST_TABLE,
    REPORT_TABLE,
    last_saved,
    save_digest,
    save_report,
)
from crowdtone.sinks.producer import Producer
from crowdtone.sources.topics import Subscription, Topic
from crowdtone.streaming.dedup import new_messages_job, new_posts_job
from crowdtone.streaming.job import StreamJob

_REPORT_SCHEMA = f"{TOTALS_SCHEMA}, advice string, position bigint"
_DIGEST_SCHEMA = "entity string, company string, mentions bigint, advice string, tone string, position bigint"


class RunningTotals:
    """Persisted running totals per entity. Adding a batch is idempotent.

    `show` is the number of top entities to print for each batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer, show: int = 0
    ) -> None:
        self._table = VersionedTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, add_totals, lookup_by="entity"
        )
        self._set_aside = BatchLog(spark, f"{folder}/without_id", MESSAGE_SCHEMA)
        self._scorer, self._show = scorer, show

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the totals, optionally filtered to the entities in `among`."""
        return self._table.read(among)

    def add_messages(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Count every message as a post and return the batch totals."""
        return self._add(self._scorer.score(decode_posts(messages)), batch_id)

    def add_posts(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Count decoded posts that have an id, quarantine the rest and return the batch totals."""
        scored = self._scorer.score(posts).drop("title", "selftext", "url", "text")
        with cached(scored):
            posts_without_id = scored.filter("coalesce(id, '') = ''")
            self._set_aside.append(
                batch_id, posts_without_id.select(*MESSAGE_KEY, "sent_at", "payload")
            )
            return self._add(scored.filter("id <> ''"), batch_id)

    def _add(self, scored: DataFrame, batch_id: int) -> DataFrame:
        batch_totals = materialize(entity_sentiment(explode_org_mentions(scored)))
        if self._show:
            batch_totals.orderBy(*report_order()).show(self._show, truncate=False)
        self._table.merge(batch_id, batch_totals)
        return batch_totals


def sentiment_job(
    posts: Subscription,
    aggregates: Topic,
    folder: str,
    scorer: Scorer,
    partitions: Sequence[int] | None = None,
    producer_id: str | None = None,
    *,
    unique_ids: bool | None = None,
    publish_all: bool = False,
    show: int = 0,
) -> StreamJob:
    """Maintain running totals per organisation and publish them after each batch.

    The job's result contains the latest totals each producer has published to `aggregates`.

    Args:
        partitions: Topic partitions assigned to this worker, or None to read all of them.
        producer_id: Must be unique among the active producers of `aggregates`.
        unique_ids: Deduplicate by post id and quarantine messages without one. If False, every
            message is counted, so totals from workers on different partitions sum exactly.
            Defaults to True unless `partitions` are assigned.
        publish_all: Publish all totals after each batch instead of only the updated ones.
        show: Number of top organisations to print for each batch.
    """
    messages = posts.stream(partitions)
    unique_ids = not partitions if unique_ids is None else unique_ids
    totals = RunningTotals(messages.sparkSession, folder, scorer, show)
    add_batch = totals.add_posts if unique_ids else totals.add_messages
    partition_suffix = "-".join(map(str, sorted(partitions))) if partitions else "all"
    producer = Producer(
        aggregates, folder, producer_id or f"partition-{partition_suffix}"
    )

    def publish_totals(batch: DataFrame, batch_id: int) -> None:
        batch_totals = add_batch(batch, batch_id)
        producer.send(
            encode_aggregates(totals.read(None if publish_all else batch_totals)),
            batch_id,
        )

    def read_published_totals() -> DataFrame:
        return get_latest_per_producer(decode_aggregates(aggregates.read()))

    if unique_ids:
        return new_posts_job(
            messages, publish_totals, folder, read_published_totals, keep_idless=True
        )
    return new_messages_job(messages, publish_totals, folder, read_published_totals)


def report_job(
    aggregates: Subscription,
    folder: str,
    rule: AdviceRule = AdviceRule(),
    increments: bool = False,
    aliases: DataFrame | None = None,
) -> StreamJob:
    """Merge incoming worker totals and overwrite the report after each batch.

    By default, messages are running totals and only the latest is used; messages without producer
    and batch ids are dropped with a warning. If `increments` is set, all messages are summed. If
    `aliases` is given, the company digest is also overwritten and becomes the job's result.
    """
    messages = aggregates.stream()
    if increments:
        aggregated = add_totals(decode_aggregates(deduplicate_messages(messages)))
    else:
        aggregated = get_latest_with_unattributed(decode_aggregates(messages))

    def refresh_report(state: DataFrame, _: int) -> None:
        state = materialize(state)
        totals = (
            state if increments else add_totals(drop_unattributed_with_warning(state))
        )
        report = save_report(build_advice_report(totals, rule), folder, rule)
        if aliases is not None:
            save_digest(advice_digest(report, aliases), folder)

    output_spec = (
        (REPORT_TABLE, _REPORT_SCHEMA)
        if aliases is None
        else (DIGEST_TABLE, _DIGEST_SCHEMA)
    )
    read_result = partial(last_saved, messages.sparkSession, folder, *output_spec)
    return StreamJob.per_batch(
        aggregated, "complete", refresh_report, folder, read_result
    )


def topic_to_advice_job(
    posts: Subscription,
    folder: str,
    scorer: Scorer,
    aliases: DataFrame,
    rule: AdviceRule = AdviceRule(),
) -> StreamJob:
    """Build a report with company names directly from post messages, refreshing it each batch."""
    totals = RunningTotals(aliases.sparkSession, folder, scorer)

    def refresh_report(batch: DataFrame, batch_id: int) -> None:
        totals.add_posts(batch, batch_id)
        reportable = filter_reportable_entities(totals.read(), rule)
        save_report(rank_entities(match_companies(reportable, aliases)), folder, rule)

    schema = f"{_REPORT_SCHEMA}, company string"
    read_result = partial(
        last_saved, aliases.sparkSession, folder, REPORT_TABLE, schema
    )
    return new_posts_job(
        posts.stream(), refresh_report, folder, read_result, keep_idless=True
    )
