"""An append-only table with exactly-once batch writes."""

import logging

from pyspark.sql import DataFrame, SparkSession

from crowdtone.folders import Folder, make_staging_name

logger = logging.getLogger(__name__)


class BatchLog:
    """A Parquet table with one subdirectory per batch. Each batch is committed atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def batches(self) -> list[str]:
        """Return the ids of the committed batches."""
        return [name.removeprefix("batch=") for name in self._folder.names()]

    def append(
        self, batch_id: int | str, df: DataFrame, divide_by: str | None = None
    ) -> None:
        """Append a batch unless already committed, optionally partitioned by column `divide_by`.

        `df` is always evaluated, because a streaming query saves its state only if the batch runs.
        """
        staging_name = make_staging_name()
        df.write.parquet(self._folder / staging_name, partitionBy=divide_by)
        try:
            self._folder.rename(staging_name, f"batch={batch_id}")
        except FileExistsError:
            logger.warning(
                "%s already holds batch %s and keeps it", self._folder.path, batch_id
            )
            self._folder.discard(staging_name)

    def read(self, batch_id: int | str | None = None) -> DataFrame:
        """Read a single batch, or all batches if `batch_id` is None."""
        self._folder.create()
        path = (
            self._folder.path
            if batch_id is None
            else self._folder / f"batch={batch_id}"
        )
        return self._spark.read.schema(self._schema).parquet(
            path, recursiveFileLookup=True
        )
