"""Batch publishing with producer and batch ids that are stable across restarts."""

import hashlib
import time

from pyspark.sql import DataFrame

from crowdtone.folders import Folder
from crowdtone.sources.topics import Topic

_FIRST_BATCH_ID_FILE = "first_batch_id"


class Producer:
    """Publishes the batches of the job that owns `folder` to a topic.

    Batch ids count up from the time of the folder's first batch, in epoch milliseconds. A retried
    batch therefore keeps its id, while a job recreated from scratch gets higher ids than any it
    published before.

    Args:
        name: The producer id. Must be unique among the topic's active producers. By default it is
            derived from a hash of `folder`.
    """

    def __init__(self, topic: Topic, folder: str, name: str | None = None) -> None:
        self._topic = topic
        self._folder = folder.rstrip("/")
        self._name = (
            name or f"job-{hashlib.sha256(self._folder.encode()).hexdigest()[:12]}"
        )

    def send(self, payloads: DataFrame, batch_index: int) -> None:
        """Publish `payloads` as the job's batch at the zero-based `batch_index`."""
        folder = Folder(payloads.sparkSession, self._folder)
        if not folder.exists(_FIRST_BATCH_ID_FILE):
            folder.write_text(_FIRST_BATCH_ID_FILE, str(time.time_ns() // 1_000_000))
        self._topic.publish(
            payloads,
            self._name,
            int(folder.read_text(_FIRST_BATCH_ID_FILE)) + batch_index,
        )
