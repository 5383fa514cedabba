"""Test batch job outputs, idempotent reruns and resuming partial runs."""

from datetime import date
from pathlib import Path

import pytest

from crowdtone import AdviceRule
from crowdtone.jobs.archive import publish_archive
from crowdtone.jobs.datasets import store_daily_sentiment, store_reach
from crowdtone.jobs.quarantine import (
    audit_archive,
    quarantine_messages,
    validate_model_output,
)
from crowdtone.jobs.reports import (
    separate_companies,
    write_company_digest,
    write_report_text,
)
from crowdtone.jobs.upserts import CurrentPosts, DecayedTotals
from crowdtone.operators.messages import decode_posts
from crowdtone.operators.totals import add_totals
from crowdtone.plans import advice_sql, posts_sql
from crowdtone.schemas import TOTALS_SCHEMA
from crowdtone.sources.backfill import assign_load_number
from crowdtone.sources.tables import read_table
from crowdtone.sources.topics import FolderTopic
from tests.comparison import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    read_text_output,
    collect_sorted_tuples,
)
from tests.faults import InjectedFailure, fail_after
from tests.samples import ALIASES, NOW, at, make_df, message, poll, tagged

REPORT_TOTALS = [
    ("Altura", 12, 0, 4, 8.00005),
    ("two\r\nlines", 10, -1, 0, 1),
    ("ALTURA", 30, 12345678.9, -1e-9, 0),
    ("Børéal", 9, 0, 0, 99),
]


def archive(spark, ids):
    rows = [
        {"seq": seq, "id": post_id, "body": "text"} for seq, post_id in enumerate(ids)
    ]
    return make_df(spark, "archive_posts", rows)


def read_published_ids(topic):
    return [
        row.id
        for row in decode_posts(topic.read()).orderBy("batch_id", "offset_no").collect()
    ]


@pytest.mark.usefixtures("many_partitions")
def test_publish_archive_deduplicates_and_preserves_file_order(spark, tmp_path, folder):
    topic = FolderTopic(spark, str(tmp_path / "topic"), "investing")
    ingested = make_df(
        spark, "ingested_ids", [("c", at(NOW)), ("c", at(NOW)), ("gone", at(NOW))]
    )
    sent = publish_archive(
        archive(spark, "edcdba"), topic, folder, published=ingested, round_size=3
    )
    assert collect_sorted_tuples(sent, "sent_no", "round_no") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    assert publish_archive(archive(spark, "edcdba"), topic, folder).count() == 0
    publish_archive(archive(spark, ["a", "gone", "new"]), topic, folder)
    assert read_published_ids(topic) == ["e", "d", "b", "a", "new"]


def test_publish_archive_recovers_from_failure_before_ledger_write(
    spark, tmp_path, folder
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), "investing")
    with fail_after(FolderTopic, "publish"), pytest.raises(InjectedFailure):
        publish_archive(archive(spark, "ab"), topic, folder)
    publish_archive(archive(spark, "abc"), topic, folder)
    assert read_published_ids(topic) == ["a", "b", "c"]


def test_publish_archive_limits_posts_per_run(spark, tmp_path, folder):
    topic = FolderTopic(spark, str(tmp_path / "topic"), "investing")
    for expected_ids in ("cb", "cba"):
        publish_archive(archive(spark, "ccba"), topic, folder, limit=2)
        assert read_published_ids(topic) == list(expected_ids)


def test_current_posts_upsert_is_idempotent_and_independent_of_batching(
    spark, odd_dir, folder
):
    polls = read_table(spark, odd_dir, "feed_polls")
    load_number_col = assign_load_number(polls, "fetch_id", 3)
    for load_number in (0, 0, 1, 2, 0):
        CurrentPosts(spark, folder).apply(polls.filter(load_number_col == load_number))
    stored = CurrentPosts(spark, folder).read().drop("fetched_at")
    assert_same_rows(
        collect_dicts(stored), run_sql(posts_sql.CURRENT_POSTS_UPSERT, odd_dir)
    )


def test_decayed_totals_resume_from_next_day(spark, odd_dir, folder):
    posts = read_table(spark, odd_dir, "tagged_posts")
    DecayedTotals(spark, folder).catch_up(
        posts.filter("tagged_at < '2024-01-30T00:00:00Z'")
    )
    for _ in range(2):
        DecayedTotals(spark, folder).catch_up(posts)
    table = DecayedTotals(spark, folder)
    assert [day.day for day in table.applied_days()] == [22, 22, 29, 30, 31]
    assert_same_rows(
        collect_dicts(table.read()), run_sql(advice_sql.DECAYED_TOTALS_UPSERT, odd_dir)
    )


def test_decayed_totals_merge_daily_and_include_late_arriving_posts(spark, folder):
    week_ago = {"tagged_at": at(NOW - 604800), "created_utc": NOW}
    posts = [
        tagged(1, ["Altura"], **week_ago),
        tagged(2, ["Altura"], created_utc=NOW + 86400),
    ]
    posts.append(tagged(3, ["Altura"], **week_ago))
    for available_posts in (posts[:2], posts, posts):
        DecayedTotals(spark, folder).catch_up(
            make_df(spark, "tagged_posts", available_posts)
        )
    table = DecayedTotals(spark, folder)
    assert table.read().collect() == [
        ("Altura", 3, 0, 0.5 + 1 + 0.5, 0, date(2024, 1, 31))
    ]
    assert len(list(Path(folder).glob("commits/*.json"))) == 3
    with pytest.raises(ValueError, match="2024-01-24"):
        table.catch_up(
            make_df(spark, "tagged_posts", [*posts, tagged(0, ["Altura"], **week_ago)])
        )


def test_report_includes_entity_when_count_overflows(spark, folder):
    entries = make_df(
        spark, TOTALS_SCHEMA, [("Altura", 2**63 - 1, 0, 0, 1), ("Altura", 50, 0, 0, 1)]
    )
    write_report_text(add_totals(entries), folder)
    text = read_text_output(Path(folder, "report_text"))
    assert (
        "Altura\n  Comment numbers: too many to count" in text
        and "Data insufficient" in text
    )


@pytest.mark.usefixtures("many_partitions")
def test_text_report_matches_format_and_overwrites_previous_output(spark, folder):
    banner = "\n========== ACCUMULATED REPORT (ALL BATCHES) WITH WEIGHTING ==========\n"
    write_report_text(make_df(spark, TOTALS_SCHEMA, REPORT_TOTALS), folder)
    assert read_text_output(Path(folder, "report_text")) == banner + (
        "Company: Altura\n"
        "  Comment numbers: 12\n"
        "  Weighted Sentiment counts: {'negative': 0.0000, 'neutral': 4.0000, 'positive': 8.0001}\n"
        "  Investment Advice: Suggestions: Buy\n\n"
        "Company: two  lines\n"
        "  Comment numbers: 10\n"
        "  Weighted Sentiment counts: "
        "{'negative': -1.0000, 'neutral': 0.0000, 'positive': 1.0000}\n"
        "  Investment Advice: Data insufficient for analysis\n\n"
        "Company: ALTURA\n"
        "  Comment numbers: 30\n"
        "  Weighted Sentiment counts: "
        "{'negative': 12345678.9000, 'neutral': 0.0000, 'positive': 0.0000}\n"
        "  Investment Advice: Suggestions: Sell\n\n"
    )
    write_report_text(
        make_df(spark, TOTALS_SCHEMA, REPORT_TOTALS),
        folder,
        AdviceRule(min_mentions=50),
    )
    placeholder = "No companies with >= 50 comments yet.\n\n"
    assert read_text_output(Path(folder, "report_text")) == banner + placeholder


def test_digest_lists_only_known_companies(spark, folder):
    aliases = make_df(spark, "company_aliases", list(ALIASES.items()))
    write_company_digest(
        make_df(spark, TOTALS_SCHEMA, [*REPORT_TOTALS, ("🚀", 50, 0, 0, 9)]),
        aliases,
        folder,
    )
    assert "Company: 🚀" in read_text_output(Path(folder, "report_text"))
    assert read_text_output(Path(folder, "digest_text")).splitlines() == [
        "Buy (positive sentiment):",
        "  1. Altura (Altura Inc.)",
        "Hold (neutral sentiment):",
        "Sell (negative sentiment):",
        "  1. ALTURA (Altura Inc.)",
    ]


def test_companies_and_unmatched_entities_are_written_separately(spark, folder):
    aliases = make_df(spark, "company_aliases", list(ALIASES.items()))
    separate_companies(make_df(spark, TOTALS_SCHEMA, REPORT_TOTALS), aliases, folder)
    companies, unmatched = (
        spark.read.parquet(f"{folder}/{n}") for n in ("companies", "unmatched")
    )
    assert collect_sorted_tuples(companies, "entity") == [("ALTURA",), ("Altura",)]
    assert collect_sorted_tuples(unmatched, "entity") == [("two\r\nlines",)]


def test_daily_rerun_overwrites_only_target_day(spark, scorer, folder):
    def run_job(title, target_day=None):
        rows = [
            poll(day, str(day), title, created_utc=NOW - day * 86400) for day in (1, 2)
        ]
        posts = make_df(spark, "feed_polls", rows).withColumnRenamed(
            "num_comments", "comms_num"
        )
        stored = store_daily_sentiment(posts, folder, scorer, target_day)
        return [
            (day.day, entity)
            for day, entity in collect_sorted_tuples(stored, "day", "entity")
        ]

    assert run_job("Altura") == [(29, "Altura"), (30, "Altura")]
    assert run_job("Galena", date(2024, 1, 30)) == [(29, "Altura"), (30, "Galena")]
    assert run_job("nobody", date(2024, 1, 29)) == [(30, "Galena")]


def test_reach_merges_days_from_separate_runs(spark, scorer, folder):
    for day, ids in enumerate(["ab", "bc"]):
        rows = [
            poll(1, post_id, "Altura", fetched_at=at(NOW + day * 86400))
            for post_id in ids
        ]
        reach = store_reach(
            make_df(spark, "feed_polls", rows), folder, scorer.find_entities
        )
    assert reach.collect() == [("Altura", 3, 1)]


def test_messages_are_accepted_or_quarantined_with_raw_payload(spark, folder):
    messages = [
        message(1, {"id": "a"}),
        message(1, {"id": "a"}),
        message(2, b"\xff\xfe"),
    ]
    quarantine = quarantine_messages(make_df(spark, "post_messages", messages), folder)
    assert quarantine.collect() == [(0, 2, "not_an_object", b"\xff\xfe")]
    accepted = spark.read.parquet(f"{folder}/messages/verdict=accepted")
    assert collect_sorted_tuples(accepted, "offset_no", "id") == [(1, "a")]


def test_skipped_archive_records_are_stored(spark, folder):
    audit_archive(archive(spark, ["a", "", "a"]), folder)
    skipped = spark.read.parquet(f"{folder}/skipped")
    assert collect_sorted_tuples(skipped, "seq", "outcome") == [
        (1, "no_id"),
        (2, "repeat"),
    ]


def test_strict_validation_raises_on_unknown_tone(spark, folder):
    posts = make_df(
        spark, "tagged_posts", [tagged(1, ["Altura"], "LABEL_1", logits=[0, 1, 2])]
    )
    assert validate_model_output(posts, folder).collect() == [(1, "unknown_tone")]
    with pytest.raises(Exception, match="unknown tone: LABEL_1"):
        validate_model_output(posts, folder, strict=True)
