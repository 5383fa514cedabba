"""End-to-end CLI tests, from raw files to the report. All posts are synthetic."""

import json
import shlex

import pytest

from crowdtone import cli
from crowdtone.learning.tone_classifier import train_tone_classifier
from crowdtone.operators.messages import decode_aggregates
from crowdtone.sources.topics import FolderTopic
from tests.comparison import read_text_output, collect_sorted_tuples
from tests.samples import NOW, aggregate, make_df, land, message, poll, tagged


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(shlex.split(command))


@pytest.fixture
def lists(odd_dir):
    return f"--names {odd_dir}/entity_names.parquet --lexicon {odd_dir}/tone_lexicon.parquet"


def test_feed_and_csv_archive_produce_report_and_digest(run, tmp_path, odd_dir, lists):
    post = {
        "id": "a",
        "title": "Altura surges",
        "created_utc": NOW,
        "community": "Traders",
    }
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "1.json").write_text(
        json.dumps({**post, "fetch_id": 1, "score": 500})
    )
    (tmp_path / "old.csv").write_text(
        "id,body,timestamp\na,Altura plunges,0\nb,Altura,2024-01-24 00:00:00\n"
    )
    path_args = f"--topics-dir {tmp_path}/topics --out {tmp_path}"
    alias_args = f"--aliases {odd_dir}/company_aliases.parquet --min-mentions 2"

    feed_args = f"--feed {tmp_path}/feed --format json"
    run(f"feed-ingest {path_args}/ingest --once {feed_args} --community traders")
    run(f"archive-ingest {path_args}/archive --archive {tmp_path}/old.csv")
    run(f"sentiment {path_args}/worker --once {lists} --as-of {NOW}")
    run(f"report {path_args}/merged --once --min-mentions 2")
    run(f"live-advice {path_args}/live --once {lists} --as-of {NOW} {alias_args}")
    run(f"digest {path_args}/lists {alias_args}")

    report = read_text_output(tmp_path / "merged" / "report_text")
    assert "{'negative': 0.0000, 'neutral': 0.5000, 'positive': 2.0000}" in report
    assert read_text_output(tmp_path / "live" / "report_text") == report
    assert "1. Altura (Altura Inc.)" in read_text_output(
        tmp_path / "lists" / "digest_text"
    )


def test_workers_aggregate_their_assigned_partitions(run, spark, tmp_path, lists):
    messages = [
        message(n, {"id": "a", "title": "Altura"}, partition=n % 2) for n in range(3)
    ]
    land(tmp_path / "investing", "post_messages", messages)
    for worker_id, partitions in enumerate(["0", "1", "0 1"]):
        path_args = f"--topics-dir {tmp_path} --out {tmp_path}/worker{worker_id}"
        run(f"sentiment {path_args} --once {lists} --partitions {partitions}")
    published = FolderTopic(
        spark, f"{tmp_path}/aggregated_results", "aggregated_results"
    ).read()
    totals = collect_sorted_tuples(
        decode_aggregates(published), "producer_id", "mentions"
    )
    assert totals == [("partition-0", 2), ("partition-0-1", 3), ("partition-1", 1)]


def test_digest_sums_or_warns_on_messages_without_producer_or_batch(
    run, tmp_path, odd_dir, caplog
):
    messages = [aggregate(1, None, None, {"Altura": (50, 0, 0, 1)})]
    land(tmp_path / "aggregated_results", "aggregate_messages", messages)
    command = (
        f"digest --topics-dir {tmp_path} --aliases {odd_dir}/company_aliases.parquet"
    )
    run(f"{command} --out {tmp_path}/newest")
    assert "about 1 entities have no producer or batch" in caplog.text
    run(f"{command} --out {tmp_path}/added --increments")
    assert "1. Altura" in read_text_output(tmp_path / "added" / "digest_text")


def test_advice_command_applies_custom_parameters(run, spark, tmp_path, lists):
    feed_post = poll(1, "a", "Altura surges", score=5, num_comments=9)
    land(tmp_path / "feed", "feed_polls", [feed_post])
    archive_post = {
        "seq": 1,
        "id": "b",
        "body": "Altura",
        "timestamp_text": str(NOW - 120),
    }
    land(tmp_path / "archive", "archive_posts", [archive_post])
    run(
        f"advice --out {tmp_path} --feed {tmp_path}/feed --archive {tmp_path}/archive {lists} "
        f"--as-of {NOW} --score-cap 10 --comment-cap 4 --half-life 60 "
        "--threshold 0.95 --min-mentions 2"
    )
    report = spark.read.parquet(f"{tmp_path}/report")
    assert report.collect() == [("Altura", 2, 0, 0.25, 3, "Hold", 1)]


@pytest.fixture
def sources(tmp_path, lists):
    """Write sample posts to each source and return the CLI options, keyed by source."""
    land(tmp_path / "feed", "feed_polls", [poll(n, f"p{n}", "Altura") for n in (1, 2)])
    land(
        tmp_path / "archive",
        "archive_posts",
        [{"seq": 1, "id": "old", "body": "Galena"}],
    )
    land(
        tmp_path / "tagged", "tagged_posts", [tagged(n, ["Altura"] * 5) for n in (1, 2)]
    )
    messages = [message(n, {"id": f"p{n}", "title": "Altura"}) for n in (1, 2)]
    land(tmp_path / "topics" / "investing", "post_messages", messages)
    source_args = {
        name: f"--{name} {tmp_path}/{name}" for name in ("feed", "archive", "tagged")
    }
    return {**source_args, "topics": f"--topics-dir {tmp_path}/topics", "lists": lists}


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("dedup {topics}", 2),
        ("dedup {topics} --horizon 60", 2),
        ("hourly {topics} {lists}", 1),
        ("leaderboards {topics} {lists}", 1),
        ("revised-totals {feed} {lists}", 1),
        ("match-feed {feed} {topics}", 2),
        ("sliding-advice {tagged} --days 3", 3),
        ("bursts {tagged} --max-pause 60", 1),
        ("alerts {tagged}", 1),
    ],
)
def test_streaming_command_runs_once_and_exports(
    run, spark, tmp_path, sources, command, rows
):
    job = f"{command.format(**sources)} --out {tmp_path}/job"
    run(f"{job} --once")
    run(f"{job} --export {tmp_path}/exports")
    assert (
        spark.read.parquet(f"{tmp_path}/exports/{command.split()[0]}").count() == rows
    )


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("score {archive} {lists}", "scored_posts", 1),
        ("daily {feed} {archive} {lists} --day 2024-01-31", "daily_sentiment", 1),
        ("current-posts {feed}", "v0-*", 2),
        ("decayed-totals {tagged}", "v0-*", 1),
        ("check-messages {topics}", "messages/verdict=accepted", 2),
        ("check-labels {tagged} --strict", "quarantine", 2),
    ],
)
def test_batch_command_writes_output_table(
    run, spark, tmp_path, sources, command, table, rows
):
    run(f"{command.format(**sources)} --out {tmp_path}/job")
    assert spark.read.parquet(f"{tmp_path}/job/{table}").count() == rows


def test_stream_scores_with_trained_classifier(run, spark, tmp_path, odd_dir, sources):
    examples = [tagged(n, [], "Negative", title="Altura") for n in range(20)]
    examples += [tagged(n, [], "Positive", title="Galena") for n in range(20, 50)]
    train_tone_classifier(make_df(spark, "tagged_posts", examples), f"{tmp_path}/model")
    model_args = (
        f"--names {odd_dir}/entity_names.parquet --tone-learned {tmp_path}/model"
    )
    run(
        f"sentiment {sources['topics']} --out {tmp_path}/worker --once {model_args} --as-of {NOW}"
    )

    # Stub the LLM endpoint with a local file.
    response_file = tmp_path / "reply.json"
    response_file.write_text(
        json.dumps({"choices": [{"message": {"content": "Sell Altura."}}]})
    )
    chat_args = f"--chat-url {response_file.as_uri()} --chat-model any"
    run(f"narrative {sources['topics']} --out {tmp_path} --min-mentions 2 {chat_args}")
    assert "Suggestions: Sell" in read_text_output(tmp_path / "report_text")
    assert read_text_output(tmp_path / "narrative_text") == "Sell Altura.\n\n"


def test_backtest_writes_summaries_and_trades(run, spark, tmp_path, odd_dir):
    tables = {
        "tagged": "tagged_posts",
        "aliases": "company_aliases",
        "prices": "daily_prices",
    }
    table_args = " ".join(
        f"--{flag} {odd_dir}/{table}.parquet" for flag, table in tables.items()
    )
    date_args = "--first-day 2024-01-22 --last-day 2024-01-30"
    run(f"backtest {table_args} {date_args} --out {tmp_path} --horizons 2")
    assert spark.read.parquet(f"{tmp_path}/backtest").count() == 3
    assert all(
        (tmp_path / table).is_dir() for table in ("calls", "portfolio", "positions")
    )


def test_lists_named_queries_and_writes_results(run, spark, tmp_path, odd_dir, capsys):
    run("list")
    assert "\nentity_advice: Give every organisation" in capsys.readouterr().out
    run(f"query overall_sentiment_totals --data {odd_dir} --out {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/overall_sentiment_totals").count() == 1


def test_pretrained_tone_model_requires_tone_labels(run, capsys):
    with pytest.raises(SystemExit):
        run("sentiment --out o --topics-dir t --names n --tone-model m")
    assert "needs --tone-labels" in capsys.readouterr().err
