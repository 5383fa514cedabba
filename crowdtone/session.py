"""Spark session setup and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crowdtone.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_SETTING: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs about a dozen JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, use the spark-submit setting."""
    builder = SparkSession.builder.appName("crowdtone")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that AQE must not coalesce.

    Use the configured value if set, otherwise one partition per core. On a cluster, executors may
    not have registered yet, so the fallback is never below Spark's default.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    return (
        num_cores if is_local(spark) else max(num_cores, int(spark.conf.get(conf_key)))
    )


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization even if it adds a shuffle, unless already configured."""
    if not spark.conf.get(_FORCE_SKEW_JOIN_SETTING, None):
        spark.conf.set(_FORCE_SKEW_JOIN_SETTING, "true")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, ahead of expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`.

    It may be unset only in local mode, which falls back to a temporary directory removed on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="crowdtone-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Materialize `rows` as Parquet, so its size is known and another session can read it.

    The table is deleted when the application exits.
    """
    shared_folder = Folder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    name = f"table-{uuid.uuid4().hex}"
    rows.write.parquet(shared_folder / name)
    shared_folder.discard_at_exit(name)
    return (
        (reader_session or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(shared_folder / name)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the context and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
