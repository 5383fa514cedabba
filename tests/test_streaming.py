"""Test that streaming jobs resume without data loss or double counting.

Each job is rebuilt for every batch. A failure is also injected into one batch after its first
commit but before Spark checkpoints it, so that the batch is replayed.
"""

from dataclasses import replace
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from crowdtone import AdviceRule
from crowdtone.folders import Folder
from crowdtone.operators.messages import decode_posts
from crowdtone.operators.totals import entity_sentiment
from crowdtone.plans import inputs_sql, streams
from crowdtone.schemas import TABLE_SCHEMAS
from crowdtone.sources.tables import stream_folder
from crowdtone.sources.topics import FolderTopic
from crowdtone.streaming import alerts, dedup, ingest, revisions, sentiment, windows
from crowdtone.streaming.job import StreamJob
from tests.comparison import run_sql, read_text_output, collect_sorted_tuples
from tests.faults import fail_after
from tests.samples import (
    ALIASES,
    NOW,
    WEIGHTING,
    aggregate,
    at,
    make_df,
    land,
    message,
    poll,
    tagged,
    write_tables,
)

SINGLE_MENTION_RULE = AdviceRule(min_mentions=1)

POST_BATCHES = [
    [
        message(2, {"id": "p1", "title": "Galena"}),
        message(1, {"id": "p1", "title": "Altura surges, still Altura"}, partition=1),
    ],
    [
        message(3, {"id": "p2", "title": "Galena plunges"}),
        message(4, {"title": "Altura"}),
    ],
    [
        message(1, {"id": "p1", "title": "Altura surges, still Altura"}, partition=1),
        message(4, {"title": "Altura"}),
        message(5, {"id": "p3", "title": "Altura"}),
        message(6, {"id": "p4", "title": "Altura"}, topic="sandbox"),
    ],
]


class LandingDirectory:
    """A streaming source directory that receives test batches for one table."""

    def __init__(self, spark, path, table):
        self.spark = spark
        self.path = path
        self.table = table

    def stream(self):
        return stream_folder(self.spark, str(self.path), TABLE_SCHEMAS[self.table])

    def topic(self, name="investing"):
        return FolderTopic(self.spark, str(self.path), name)

    def run(self, batches, build_job, stop_in=1, stop=(Folder, "rename")):
        for batch_index, batch in enumerate(batches):
            land(self.path, self.table, batch)
            if batch_index == stop_in:
                with fail_after(*stop), pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    build_job().catch_up()
            build_job().catch_up()
        return build_job().result()


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: LandingDirectory(spark, tmp_path / table, table)


@pytest.fixture
def outbox(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "outbox"), "out")


@pytest.mark.parametrize(
    ("keyword", "expected"),
    [
        (None, [("a", None), ("b", "Earnings")]),
        ("EARN", [("a", "learning"), ("b", "Earnings")]),
    ],
)
def test_feed_ingest_filters_and_deduplicates_posts(
    inbox, outbox, folder, keyword, expected
):
    batches = [
        [
            poll(2, "a", "edited"),
            poll(1, "a"),
            poll(3, "c", "earn", community="elsewhere"),
        ],
        [
            poll(1, "a"),
            poll(4, "a", "learning"),
            poll(5, "b", "Earnings"),
            poll(6, None, "earn"),
        ],
        [poll(7, "b", "earn again")],
    ]
    feed = inbox("feed_polls")
    published_df = feed.run(
        batches,
        lambda: ingest.feed_ingest_job(
            feed.stream(), outbox, folder, "TRADERS", keyword
        ),
    )
    assert collect_sorted_tuples(decode_posts(published_df), "id", "title") == expected


def test_dedup_keeps_first_message_per_id(inbox, folder):
    source = inbox("post_messages")
    deduped_df = source.run(
        POST_BATCHES, lambda: dedup.dedup_posts_job(source.topic().stream(), folder)
    )
    assert collect_sorted_tuples(deduped_df, "id", "offset_no") == [
        ("p1", 1),
        ("p2", 3),
        ("p3", 5),
    ]


def test_uses_rocksdb_state_store_on_cluster(inbox, folder, monkeypatch):
    monkeypatch.setattr("crowdtone.streaming.job.is_local", lambda spark: False)
    source = inbox("post_messages")
    for batch in POST_BATCHES[::2]:
        land(source.path, source.table, batch)
        job = dedup.dedup_posts_job(source.topic().stream(), folder)
        query = job.start(interval=None)
        query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert collect_sorted_tuples(job.result(), "id") == [("p1",), ("p3",)]


def test_each_message_is_read_once(inbox, outbox, folder, scorer):
    source = inbox("post_messages")
    messages = [message(n, {"id": f"p{n % 7}", "title": "Altura"}) for n in range(40)]
    land(source.path, source.table, messages)
    query = sentiment.sentiment_job(source.topic(), outbox, folder, scorer).start(
        interval=None
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 40


@pytest.mark.parametrize(("max_lateness", "dropped"), [(86400, 0), (0, 1)])
def test_late_post_is_kept_or_logged_as_dropped(
    inbox, folder, caplog, max_lateness, dropped
):
    source, late_count = inbox("post_messages"), 0
    for batch in (
        [message(30_000, {"id": "a"})],
        [message(0, {"id": "b"}, partition=1)],
    ):
        land(source.path, source.table, batch)
        job = dedup.dedup_within_horizon_job(
            source.topic().stream(), folder, 3600, max_lateness
        )
        late_count += job.catch_up()
    assert (late_count, job.result().count()) == (dropped, 2 - dropped)
    assert caplog.text.count("dropped 1 late rows") == dropped


def test_dedup_state_expires_after_horizon(inbox, folder):
    event_batches = [
        [(0, "a"), (0, "a")],
        [(3599, "a")],
        [(9000, "b")],
        [(9001, "a"), (9002, "b")],
    ]
    batches = [
        [message(second, {"id": post_id}) for second, post_id in batch]
        for batch in event_batches
    ]
    source = inbox("post_messages")
    build_job = partial(dedup.dedup_within_horizon_job, folder=folder, max_lateness=0)
    deduped_df = source.run(
        batches, lambda: build_job(source.topic().stream()), stop_in=None
    )
    assert collect_sorted_tuples(deduped_df, "offset_no", "id") == [
        (0, "a"),
        (9000, "b"),
        (9001, "a"),
    ]


def test_dedup_with_horizon_keeps_all_ids_with_repeats_at_least_an_hour_apart(
    spark, odd_dir
):
    rows = collect_sorted_tuples(
        streams.stream_dedup_with_horizon(spark, odd_dir), "id", "sent_ms"
    )
    first_messages = run_sql(f"SELECT id FROM ({inputs_sql.FIRST_MESSAGES})", odd_dir)
    all_ids = {row["id"] for row in first_messages}
    assert {post_id for post_id, _ in rows} == all_ids
    assert all(a[0] != b[0] or b[1] - a[1] >= 3_600_000 for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("stop", [(Folder, "rename"), (FolderTopic, "publish")])
def test_sentiment_totals(spark, inbox, outbox, folder, scorer, stop, capsys):
    source = inbox("post_messages")
    totals_df = source.run(
        POST_BATCHES,
        lambda: sentiment.sentiment_job(source.topic(), outbox, folder, scorer, show=5),
        stop=stop,
    )
    assert collect_sorted_tuples(totals_df.drop("producer_id")) == [
        ("Altura", 3, 0, 1, 2),
        ("Galena", 1, 1, 0, 0),
    ]
    assert outbox.read().count() == 3
    assert collect_sorted_tuples(
        spark.read.parquet(f"{folder}/without_id"), "offset_no"
    ) == [(4,)]
    assert "|Galena|1 " in capsys.readouterr().out


def test_single_run_processes_multiple_micro_batches(
    spark, inbox, outbox, folder, scorer
):
    source = inbox("post_messages")
    for batch_index in range(6):
        posts = [
            {"id": f"p{batch_index}", "title": "Altura"},
            {"id": "pinned", "title": "Galena"},
        ]
        land(
            source.path,
            source.table,
            [message(2 * batch_index + n, post) for n, post in enumerate(posts)],
        )
    rate_limited_topic = FolderTopic(spark, str(source.path), "investing", max_files=1)
    job = sentiment.sentiment_job(rate_limited_topic, outbox, folder, scorer)
    job.catch_up()
    assert collect_sorted_tuples(job.result(), "entity", "mentions") == [
        ("Altura", 6),
        ("Galena", 1),
    ]
    assert outbox.read().select("batch_id").distinct().count() == 6


def test_worker_with_new_checkpoint_supersedes_previous_totals(
    inbox, outbox, tmp_path, scorer
):
    def build_worker(run_name):
        return sentiment.sentiment_job(
            source.topic(), outbox, str(tmp_path / run_name), scorer
        )

    source = inbox("post_messages")
    source.run(POST_BATCHES[:2], lambda: build_worker("first"), stop_in=None)
    totals_df = source.run(
        POST_BATCHES[2:], lambda: build_worker("second"), stop_in=None
    )
    assert collect_sorted_tuples(totals_df.drop("producer_id")) == [
        ("Altura", 3, 0, 1, 2),
        ("Galena", 1, 1, 0, 0),
    ]


def test_report_merges_totals_from_per_partition_workers(
    inbox, outbox, tmp_path, scorer
):
    def build_worker(partition):
        job_dir = str(tmp_path / f"worker{partition}")
        return sentiment.sentiment_job(
            source.topic(), outbox, job_dir, scorer, [partition], unique_ids=False
        )

    source = inbox("post_messages")
    source.run(POST_BATCHES, lambda: build_worker(0))
    build_worker(1).catch_up()
    report_job = sentiment.report_job(
        outbox, str(tmp_path / "report"), SINGLE_MENTION_RULE
    )
    report_job.catch_up()
    expected = [("Altura", 4, 0, 2, 2, "Buy", 1), ("Galena", 2, 1, 1, 0, "Sell", 2)]
    assert collect_sorted_tuples(report_job.result()) == expected


@pytest.mark.parametrize(("increments", "mentions"), [(False, 11), (True, 15)])
def test_report_aggregates_snapshots_or_increments(
    inbox, tmp_path, increments, mentions
):
    latest_message = aggregate(1, "a", 1, {"Altura": (6, 0, 0, 6)})
    batches = [
        [latest_message],
        [latest_message, aggregate(2, "b", 0, {"Altura": (5, 0, 1, 0)})],
        [aggregate(3, "a", 0, {"Altura": (4, 0, 0, 4)}), aggregate(4, "a", 2, b"ping")],
    ]
    source = inbox("aggregate_messages")
    job_dir = tmp_path / "report"
    report_df = source.run(
        batches,
        lambda: sentiment.report_job(
            source.topic(), str(job_dir), increments=increments
        ),
        None,
    )
    assert collect_sorted_tuples(report_df, "entity", "mentions", "advice") == [
        ("Altura", mentions, "Buy")
    ]
    assert f"Comment numbers: {mentions}\n" in read_text_output(job_dir / "report_text")


def test_digest_updates_from_messages_without_headers(spark, inbox, tmp_path):
    first = aggregate(1, None, None, {"Altura": (10, 0, 0, 1), "Børéal": (10, 0, 0, 2)})
    second = aggregate(2, None, None, {"Altura": (5, 9, 0, 0), "🚀": (50, 0, 0, 1)})
    batches = [[first], [first, second]]
    aliases_df = make_df(spark, "company_aliases", list(ALIASES.items()))
    source = inbox("aggregate_messages")
    job_dir = tmp_path / "digest"
    digest_df = source.run(
        batches,
        lambda: sentiment.report_job(
            source.topic(), str(job_dir), AdviceRule(), True, aliases_df
        ),
    )
    assert collect_sorted_tuples(digest_df) == [
        ("Altura", "Altura Inc.", 15, "Sell", "negative", 1),
        ("Børéal", "Børéal SA", 10, "Buy", "positive", 1),
    ]
    assert read_text_output(job_dir / "digest_text").endswith(
        "sentiment):\n  1. Altura (Altura Inc.)\n"
    )


def test_live_report_keeps_entities_missing_from_last_batch(
    spark, inbox, folder, scorer
):
    aliases_df = make_df(spark, "company_aliases", list(ALIASES.items()))
    source = inbox("post_messages")
    report_df = source.run(
        POST_BATCHES,
        lambda: sentiment.topic_to_advice_job(
            source.topic(), folder, scorer, aliases_df, SINGLE_MENTION_RULE
        ),
    )
    assert collect_sorted_tuples(report_df) == [
        ("Altura", 3, 0, 1, 2, "Buy", 1, "Altura Inc."),
        ("Galena", 1, 1, 0, 0, "Sell", 2, None),
    ]


def test_late_post_updates_its_hourly_window(inbox, folder, scorer):
    def make_post_message(offset, post_id, created_utc):
        return message(
            offset, {"id": post_id, "title": "Altura", "created_utc": created_utc}
        )

    old_timestamp = NOW - 90 * 86400
    batches = [
        [make_post_message(1, "a", old_timestamp), make_post_message(2, "b", NOW)],
        [
            make_post_message(3, "c", old_timestamp + 3599.5),
            make_post_message(4, "b", old_timestamp),
        ],
    ]
    source = inbox("post_messages")
    hourly_df = source.run(
        batches,
        lambda: windows.hourly_sentiment_job(source.topic().stream(), folder, scorer),
    )
    assert collect_sorted_tuples(hourly_df, "hour_start", "mentions") == [
        (old_timestamp, 2),
        (NOW, 1),
    ]


def test_daily_leaderboard_accumulates_across_triggers(inbox, folder, scorer):
    batches = [
        *POST_BATCHES,
        [message(7, b"ping")],
        [message(86400, {"title": "Galena"})],
    ]
    source = inbox("post_messages")
    leaderboards_df = source.run(
        batches,
        lambda: windows.leaderboards_job(source.topic().stream(), folder, scorer),
    )
    assert collect_sorted_tuples(
        leaderboards_df.selectExpr("day(batch_day)", "position", "entity", "mentions")
    ) == [
        (1, 1, "Galena", 1),
        (31, 1, "Altura", 4),
        (31, 2, "Galena", 2),
    ]


def test_prints_leaderboard_for_every_day_of_long_backlog(
    inbox, folder, scorer, capsys
):
    messages = [message(86400 * day, {"title": "Altura"}) for day in range(40)]
    source = inbox("post_messages")
    leaderboards_df = source.run(
        [messages],
        lambda: windows.leaderboards_job(source.topic().stream(), folder, scorer),
    )
    assert leaderboards_df.count() == capsys.readouterr().out.count("|Altura|") == 40


def test_leaderboard_backfill_processes_one_day_per_batch(spark, tmp_path, monkeypatch):
    messages = [message(43200 * half_day, {"title": "Altura"}) for half_day in range(8)]
    data_dir = write_tables(
        tmp_path, {"post_messages": messages, "entity_names": [("Altura", "ORG")]}
    )
    monkeypatch.setattr(streams, "work_folder", lambda *_: str(tmp_path / "job"))
    assert (
        collect_sorted_tuples(
            streams.stream_batch_leaderboards(spark, data_dir), "mentions"
        )
        == [(2,)] * 4
    )
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) == 4


def test_sliding_windows_reach_min_mentions_across_batches(inbox, folder):
    batches = [
        [tagged(1, ["Altura"] * 9, "Positive")],
        [tagged(2, ["Altura"], created_utc=NOW - 5 * 86400)],
        [tagged(3, ["Altura"], created_utc=NOW - 6 * 86400)],
    ]
    source = inbox("tagged_posts")
    advice_df = source.run(
        batches, lambda: windows.sliding_advice_job(source.stream(), folder)
    )
    actual_df = advice_df.selectExpr("day(first_day)", "mentions", "advice")
    assert collect_sorted_tuples(actual_df) == [(25, 11, "Buy"), (26, 10, "Buy")]


def test_late_post_merges_two_mention_bursts(inbox, folder):
    def make_post(post_no, second, mentions=1):
        return tagged(post_no, ["Altura"] * mentions, created_utc=NOW + second)

    batches = [
        [make_post(1, 0.5, 2), make_post(2, 7200.5), make_post(3, 10800.75)],
        [make_post(4, 3600.5)],
    ]
    source = inbox("tagged_posts")
    bursts_df = source.run(
        batches, lambda: windows.mention_bursts_job(source.stream(), folder)
    )
    assert bursts_df.collect() == [("Altura", NOW, NOW + 7200, 3, 4)]


@pytest.mark.usefixtures("many_partitions")
def test_alerts_track_advice_transitions_within_and_across_batches(inbox, folder):
    batches = [
        [tagged(2, ["Altura"], "Positive"), tagged(1, ["Altura"] * 9, "Positive")],
        [
            tagged(4, ["Altura"] * 10, "Negative"),
            tagged(3, ["Altura"] * 10, "Negative"),
        ],
        [tagged(5, ["Altura", "Galena"], "Negative")],
    ]
    source = inbox("tagged_posts")
    alerts_df = source.run(
        batches, lambda: alerts.advice_alerts_job(source.stream(), folder, WEIGHTING)
    )
    assert collect_sorted_tuples(alerts_df) == [
        ("Altura", 2, "Insufficient", "Buy", 10),
        ("Altura", 3, "Buy", "Hold", 20),
        ("Altura", 4, "Hold", "Sell", 30),
    ]


def test_newer_post_version_retracts_previous_contribution(inbox, folder, scorer):
    later_fetch_time = at(NOW + 30 * 86400)
    batches = [
        [poll(5, "a", "Altura surges", score=123)],
        [poll(6, "b", "Galena plunges", fetched_at=later_fetch_time)],
        [
            poll(7, "a", "[removed]", fetched_at=later_fetch_time),
            poll(8, "b", "Altura, polled earlier"),
        ],
    ]
    feed = inbox("feed_polls")
    totals_df = feed.run(
        batches, lambda: revisions.revised_totals_job(feed.stream(), folder, scorer)
    )
    assert totals_df.collect() == [("Galena", 1, 1, 0, 0)]


def test_retraction_preserves_precision_of_tiny_weight(inbox, folder, scorer):
    old_timestamp = NOW - 200 * 604800
    batches = [
        [
            poll(1, "a", "Altura", created_utc=old_timestamp),
            poll(2, "b", "Altura Altura", score=37),
        ],
        [poll(3, "b", "Altura", score=111, created_utc=NOW - 1)],
        [poll(4, "b", "Altura surges", created_utc=None)],
    ]
    feed = inbox("feed_polls")
    totals_df = feed.run(
        batches,
        lambda: revisions.revised_totals_job(feed.stream(), folder, scorer),
        stop_in=None,
    )
    assert totals_df.collect() == [
        ("Altura", 2, 0, pytest.approx(2**-200, rel=1e-12, abs=0), 0)
    ]


def test_stream_stream_join_matches_polls_and_messages_across_batches(inbox, folder):
    feed = inbox("feed_polls")
    message_source = inbox("post_messages")
    batches = [
        ([poll(0, "a", score=1), poll(900_000, "x")], [message(10, {"id": "b"})]),
        (
            [poll(0, "a", score=1)],
            [message(3600, {"id": "a", "score": 5}), message(3601, {"id": "a"})],
        ),
        ([poll(20, "b")], [message(3600, {"id": "a", "score": 5})]),
    ]
    for polls, messages in batches:
        land(feed.path, feed.table, polls)
        land(message_source.path, message_source.table, messages)
        job = ingest.feed_topic_match_job(
            feed.stream(), message_source.topic().stream(), folder
        )
        job.catch_up()
    assert collect_sorted_tuples(job.result()) == [
        (0, 0, 3600, "a", 3600, 4),
        (20, 0, 10, "b", -10, None),
    ]


def test_watermark_bounds_join_state(inbox, folder):
    feed = inbox("feed_polls")
    message_source = inbox("post_messages")
    for second in (0, 100_000):
        land(feed.path, feed.table, [poll(second, "a")])
        land(
            message_source.path,
            message_source.table,
            [message(second + 5, {"id": "a"})],
        )
        job = ingest.feed_topic_match_job(
            feed.stream(), message_source.topic().stream(), folder, 3600, 60
        )
        query = job.start(interval=None)
        query.awaitTermination()
        assert (
            sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 5
        )
    assert collect_sorted_tuples(job.result(), "fetch_id", "offset_no") == [
        (0, 5),
        (100_000, 100_005),
    ]


def test_totals_are_correct_after_task_retries(inbox, outbox, folder, scorer):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    def classify_tone_with_failure(posts_df):
        return scorer.classify_tone(
            posts_df.mapInArrow(fail_first_attempt, posts_df.schema)
        )

    flaky_scorer = replace(scorer, classify_tone=classify_tone_with_failure)
    source = inbox("post_messages")
    totals_df = source.run(
        POST_BATCHES,
        lambda: sentiment.sentiment_job(
            source.topic(), outbox, folder, flaky_scorer, publish_all=True
        ),
        stop_in=None,
    )
    assert collect_sorted_tuples(totals_df.drop("producer_id")) == [
        ("Altura", 3, 0, 1, 2),
        ("Galena", 1, 1, 0, 0),
    ]
    assert outbox.read().count() == 1 + 2 + 2


def test_batch_operators_keep_running_totals_on_a_live_stream(inbox, folder, scorer):
    source, snapshots = inbox("post_messages"), []
    for batch in POST_BATCHES[:2]:
        land(source.path, source.table, batch)
    totals_df = entity_sentiment(scorer.mentions(decode_posts(source.topic().stream())))
    job = StreamJob.per_batch(
        totals_df,
        "complete",
        lambda batch_df, _: snapshots.append(collect_sorted_tuples(batch_df)),
        folder,
        list,
    )
    query = job.start("100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert snapshots[-1] == [("Altura", 3, 0, 1, 2), ("Galena", 2, 1, 1, 0)]
