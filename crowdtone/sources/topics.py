"""Topics: the message logs that connect jobs, backed by Kafka or by a folder."""

import json
import threading
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    current_timestamp,
    expr,
    isnull,
    lit,
    map_entries,
)
from pyspark.sql.types import StructType

from crowdtone.folders import Folder
from crowdtone.operators.ordering import (
    compute_partition_offsets,
    with_partition_row_index,
)
from crowdtone.schemas import MESSAGE_SCHEMA
from crowdtone.session import cached
from crowdtone.sinks.batch_log import BatchLog
from crowdtone.sources.tables import stream_folder

_OFFSET_CLAIMS_DIR = "_offsets"
_OFFSET_CLAIM_LOCK = threading.Lock()


class Subscription(Protocol):
    """The consumer interface of a topic. Messages follow `MESSAGE_SCHEMA`."""

    def stream(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Stream the given partitions (all by default) from the earliest offset."""


class Topic(Subscription, Protocol):
    """A topic that also supports batch reads and publishing."""

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""

    def publish(self, payloads: DataFrame, producer_id: str, batch_id: int) -> None:
        """Publish one unkeyed message per `payload`, tagged with its producer and batch ids."""


@dataclass(frozen=True)
class LoggedTopic:
    """A single topic within a streamed message log. Columns missing from the log are null."""

    log: DataFrame
    name: str

    def stream(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Stream the given partitions (all by default) from the earliest offset."""
        messages = filter_topic(
            self.log.to(StructType.fromDDL(MESSAGE_SCHEMA)), self.name
        )
        return (
            messages.filter(col("partition_no").isin(*partitions))
            if partitions
            else messages
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing is idempotent per producer and batch.

    A published batch has one folder per partition. Other programs may add files named `*.parquet`.

    Attributes:
        partition_count: The number of partitions that published messages are distributed across.
        max_files: The maximum number of files per micro-batch.
    """

    spark: SparkSession
    path: str
    name: str
    partition_count: int = 1
    max_files: int | None = None

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""
        return filter_topic(self._log().read(), self.name)

    def stream(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Stream the given partitions (all by default) from the earliest offset."""
        Folder(self.spark, self.path).create()
        path = self.path
        if partitions:
            globs = "".join(
                f",batch=*/partition={partition}" for partition in set(partitions)
            )
            path = f"{path}/{{*.parquet,[!_]*/*.parquet{globs}}}"
        messages = stream_folder(
            self.spark, path, MESSAGE_SCHEMA, max_files=self.max_files
        )
        return LoggedTopic(messages, self.name).stream(partitions)

    def publish(self, payloads: DataFrame, producer_id: str, batch_id: int) -> None:
        """Publish one message per `payload`. Offsets increase in row order and across batches."""
        batch_key = quote(f"{self.name}.{producer_id}.{batch_id}", safe="").replace(
            "%", "~"
        )
        with cached(with_partition_row_index(payloads.select("payload"))) as indexed_df:
            partition_offset, count = compute_partition_offsets(indexed_df, "_range")
            partition = expr(f"pmod(hash(payload), {self.partition_count})")
            envelope = {
                "topic": lit(self.name),
                "partition_no": partition,
                "offset_no": expr(
                    f"{self._claim_offsets(count)}L + {partition_offset} + _row"
                ),
                "sent_at": current_timestamp(),
                "producer_id": lit(producer_id),
                "batch_id": expr(f"{batch_id}L"),
                "partition": partition,
            }
            messages = indexed_df.withColumns(envelope).drop("_range", "_row")
            self._log().append(batch_key, messages, divide_by="partition")

    def _claim_offsets(self, count: int) -> int:
        """Reserve `count` offsets and return the first.

        Each claim is a numbered file that stores its exclusive end offset.
        """
        claims = Folder(self.spark, f"{self.path}/{_OFFSET_CLAIMS_DIR}")
        with _OFFSET_CLAIM_LOCK:
            while True:
                next_id = bisect_left(
                    range(2**32), True, key=lambda n: not claims.exists(str(n))
                )
                start_offset = int(claims.read_text(str(next_id - 1))) if next_id else 0
                try:
                    claims.write_text(str(next_id), str(start_offset + count))
                    return start_offset
                except OSError:
                    if not claims.exists(str(next_id)):
                        raise

    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self.path, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Producer and batch ids are sent as headers.

    Delivery is at-least-once, so a retried batch is written again. Consumers are not affected: they
    deduplicate by post id and keep only the latest running total.

    Attributes:
        servers: The bootstrap servers, as comma-separated `host:port` pairs.
        group_id: A fixed consumer group, for brokers that require one.
        max_messages: The maximum number of messages per micro-batch.
    """

    spark: SparkSession
    servers: str
    name: str
    group_id: str | None = None
    max_messages: int | None = None

    def source_options(self, partitions: Sequence[int] | None = None) -> dict[str, str]:
        """Return the Kafka source options for the given partitions (all by default)."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        if partitions:
            options["assign"] = json.dumps({self.name: sorted(set(partitions))})
        else:
            options["subscribe"] = self.name
        if self.group_id:
            options["kafka.group.id"] = self.group_id
        if self.max_messages:
            options["maxOffsetsPerTrigger"] = str(self.max_messages)
        return options

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.source_options())
        )

    def stream(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Stream the given partitions (all by default) from the earliest offset."""
        options = self.source_options(partitions)
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def publish(self, payloads: DataFrame, producer_id: str, batch_id: int) -> None:
        """Publish one unkeyed message per `payload`."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        records = to_kafka_records(payloads, producer_id, batch_id)
        records.write.save(format="kafka", mode="append", **options)


def filter_topic(messages: DataFrame, topic_name: str) -> DataFrame:
    """Filter messages to one topic. Null topics come from single-topic logs and are kept."""
    return messages.filter(isnull("topic") | (col("topic") == topic_name))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""

    def header_expr(name: str) -> str:
        return (
            f"string(try_element_at(filter(headers, h -> h.key = '{name}'), -1).value)"
        )

    return records.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        "timestamp AS sent_at",
        f"{header_expr('producer_id')} AS producer_id",
        f"try_cast({header_expr('batch_id')} AS bigint) AS batch_id",
        "value AS payload",
    )


def to_kafka_records(payloads: DataFrame, producer_id: str, batch_id: int) -> DataFrame:
    """Convert payloads to the columns that the Kafka sink expects."""
    headers = create_map(
        lit("producer_id"),
        lit(producer_id.encode()),
        lit("batch_id"),
        lit(str(batch_id).encode()),
    )
    return payloads.select(
        expr("payload AS value"), map_entries(headers).alias("headers")
    )
