"""Test folder-backed topics, Kafka connector options and records, and ordered backfills."""

import json

from crowdtone.schemas import MESSAGE_SCHEMA
from crowdtone.sources.backfill import OrderedBackfill, assign_load_number
from crowdtone.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from crowdtone.streaming.job import StreamJob
from tests.comparison import collect_sorted_tuples
from tests.samples import make_df


def test_folder_topic_publish_is_idempotent_per_producer_and_batch(spark, folder):
    topic = FolderTopic(spark, folder, "investing", partition_count=2)
    payloads_df = make_df(spark, "payload binary", [(bytes([n]),) for n in range(20)])
    for producer_id, batch_id in [
        ("a/b c", 0),
        ("a/b c", 0),
        ("a/b c", 1),
        ("other", 0),
    ]:
        topic.publish(payloads_df, producer_id, batch_id)
    FolderTopic(spark, folder, "sandbox").publish(payloads_df, "other", 0)
    counts_df = topic.read().groupBy("producer_id", "batch_id").count()
    assert collect_sorted_tuples(counts_df) == [
        ("a/b c", 0, 20),
        ("a/b c", 1, 20),
        ("other", 0, 20),
    ]
    assert collect_sorted_tuples(topic.read().select("partition_no").distinct()) == [
        (0,),
        (1,),
    ]
    offsets = [
        row[-1]
        for row in collect_sorted_tuples(
            topic.read(), "producer_id", "batch_id", "offset_no"
        )
    ]
    assert offsets == sorted(set(offsets))


def test_worker_reads_only_files_in_assigned_partition(spark, tmp_path, folder):
    topic = FolderTopic(spark, str(tmp_path / "topic"), "investing", partition_count=2)
    topic.publish(
        make_df(spark, "payload binary", [(bytes([n]),) for n in range(20)]),
        "sender",
        0,
    )
    expected = collect_sorted_tuples(topic.read().filter("partition_no = 1"))
    for unassigned_file in tmp_path.glob("topic/*/partition=0/*.parquet"):
        # Corrupt the file so that the job fails if it reads this partition.
        unassigned_file.write_text("no Parquet")
    job = StreamJob.appending(topic.stream([1]), folder, "messages")
    job.catch_up()
    assert 0 < len(expected) < 20 and collect_sorted_tuples(job.result()) == expected


def test_kafka_source_options_select_one_several_or_all_partitions(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "investing")
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "subscribe": "investing",
    }
    assert "subscribe" not in topic.source_options([0])
    assert json.loads(topic.source_options([0])["assign"]) == {"investing": [0]}
    assert json.loads(topic.source_options([1, 0])["assign"]) == {"investing": [0, 1]}
    options = KafkaTopic(
        spark, "broker.example:9092", "t", "group", 500
    ).source_options()
    assert (options["kafka.group.id"], options["maxOffsetsPerTrigger"]) == (
        "group",
        "500",
    )


def test_producer_and_batch_ids_round_trip_through_kafka_headers(spark):
    outgoing_df = to_kafka_records(
        make_df(spark, "payload binary", [(b"{}",)]), "wörker", 7
    )
    headers_type = "array<struct<key:string,value:binary>>"
    assert outgoing_df.dtypes == [("value", "binary"), ("headers", headers_type)]
    records_df = outgoing_df.union(outgoing_df.selectExpr("value", "NULL")).selectExpr(
        "*", "'t' AS topic", "1 AS partition", "5L AS offset", "now() AS timestamp"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == make_df(spark, MESSAGE_SCHEMA, []).dtypes
    expected = [("t", 1, 5, "wörker", 7, b"{}"), ("t", 1, 5, None, None, b"{}")]
    assert collect_sorted_tuples(messages_df.drop("sent_at")) == expected


def test_backfill_loads_all_rows_in_order(spark):
    numbers = [-(2**63), 2**63 - 1, *range(60), *[30] * 40]
    df = make_df(spark, "n bigint", [(n,) for n in numbers])
    loaded_numbers, cumulative_counts = [], []
    for load_path in OrderedBackfill(df, assign_load_number(df, "n", loads=25)).land():
        loaded_numbers += [
            n for (n,) in collect_sorted_tuples(spark.read.parquet(load_path), "n")
        ]
        assert loaded_numbers == sorted(n for n in numbers if n <= loaded_numbers[-1])
        cumulative_counts.append(len(loaded_numbers))
    assert len(cumulative_counts) > 10 and cumulative_counts[-1] == len(numbers)
