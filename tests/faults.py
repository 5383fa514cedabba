"""Fault injection helpers that simulate job crashes and lost shuffle output."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession


class InjectedFailure(Exception):
    """Raised by a test to simulate a job crash."""


def fail_after(target_class: type, method_name: str):
    """Return a patch that makes the method raise `InjectedFailure` after it completes."""
    original = getattr(target_class, method_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise InjectedFailure("stopped by the test")

    return patch.object(target_class, method_name, call_then_fail)


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output once during each Parquet write.

    Asserts on exit that at least one stage was retried.
    """
    sc = spark.sparkContext
    original = DataFrameWriter.parquet
    scheduler = sc._jsc.sc().dagScheduler()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def drop_shuffle_output(job_threshold: int, write_done: threading.Event) -> None:
        while not write_done.wait(0.002):
            if scheduler.numTotalJobs() >= job_threshold:
                map_output_tracker.removeOutputsOnExecutor("driver")
                return

    def write_with_shuffle_loss(*args, **kwargs):
        write_done = threading.Event()
        with ThreadPoolExecutor(1) as pool:
            # Each shuffle runs as a separate job, so wait for a later job that reads its output.
            future = pool.submit(
                drop_shuffle_output, scheduler.numTotalJobs() + 2, write_done
            )
            try:
                original(*args, **kwargs)
            finally:
                write_done.set()
            future.result()

    first_job_id = scheduler.numTotalJobs()
    with patch.object(DataFrameWriter, "parquet", write_with_shuffle_loss):
        yield
    jobs = filter(
        None,
        map(status_tracker.getJobInfo, range(first_job_id, scheduler.numTotalJobs())),
    )
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(stage.currentAttemptId for stage in stages), "no loss took effect"
