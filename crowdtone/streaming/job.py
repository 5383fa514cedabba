"""Streaming job lifecycle: start, drain and resume from a checkpoint."""

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crowdtone.folders import Folder
from crowdtone.session import is_local, overridden, get_shuffle_partitions
from crowdtone.sources.backfill import BackfillSource

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]
ResultReader = Callable[[], DataFrame]

_PROGRESS_INTERVAL_SECONDS = 10
_START_LOCK = threading.Lock()
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Use the RocksDB state store on clusters, where deduplication state outgrows the heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Hadoop's local file system has its own checksums and spawns a process per rename by default.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with a reader for its output.

    Attributes:
        folder: Directory for the checkpoint and the job's tables, which must be kept together.
        result: Reads the job's output as of the last completed batch.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result: ResultReader

    @classmethod
    def per_batch(
        cls,
        stream: DataFrame,
        output_mode: str,
        handler: BatchHandler,
        folder: str,
        read_result: ResultReader,
    ) -> "StreamJob":
        """Create a job that passes each micro-batch to `handler`, which must be idempotent."""

        def process_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution (AQE) for stateful streams. The handler runs
            # regular batch queries, which need AQE to split skewed joins and size output files.
            with overridden(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
                handler(batch, batch_id)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            process_batch_with_aqe
        )
        return cls(stream.sparkSession, writer, folder, read_result)

    @classmethod
    def appending(cls, stream: DataFrame, folder: str, table_name: str) -> "StreamJob":
        """Create a job that appends each row exactly once to the Parquet table `table_name`."""
        spark = stream.sparkSession
        path = f"{folder}/{table_name}"
        Folder(spark, path).create()
        writer = stream.writeStream.format("parquet").option("path", path)
        return cls(
            spark,
            writer,
            folder,
            lambda: spark.read.schema(stream.schema).parquet(path),
        )

    def start(self, interval: str | None = "20 seconds") -> StreamingQuery:
        """Trigger a micro-batch every `interval`. If None, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        # A query copies the session configuration at startup.
        with _START_LOCK, overridden(self.spark, self._missing_settings()):
            return writer.trigger(**trigger).start()

    def run(self, interval: str | None) -> int:
        """Run the job until it terminates. Log and return the number of late rows dropped."""
        query = self.start(interval)
        total_dropped = 0
        last_logged_batch_id = -1
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                dropped = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                if dropped and progress.batchId > last_logged_batch_id:
                    logger.warning(
                        "batch %d dropped %d late rows", progress.batchId, dropped
                    )
                    total_dropped = total_dropped + dropped
                    last_logged_batch_id = progress.batchId
        return total_dropped

    def catch_up(self) -> int:
        """Process all new data since the last run and return the number of late rows dropped."""
        return self.run(interval=None)

    def backfill(self, *sources: BackfillSource) -> DataFrame:
        """Run the job over every load from the backfill sources and return its result."""
        backfill_concurrently([self], sources)
        return self.result()

    def _missing_settings(self) -> dict[str, str]:
        settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        if not is_local(self.spark):
            settings |= _CLUSTER_SETTINGS
        if Folder(self.spark, self.folder).is_on_local_disk():
            settings |= _LOCAL_DISK_SETTINGS
        return {
            key: value
            for key, value in settings.items()
            if not self.spark.conf.get(key, None)
        }


def backfill_concurrently(
    jobs: Sequence[StreamJob], sources: Sequence[BackfillSource]
) -> None:
    """Run jobs concurrently, landing each load once all jobs have processed the previous one."""
    queries = [job.start("0 seconds") for job in jobs]
    try:
        for _ in zip_longest(*(source.land() for source in sources)):
            # Wait twice: the first wait may end on a file listing started before the load landed.
            for query in 2 * queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for source in sources:
        source.discard()
