"""Backfill sources that feed historical data to incremental jobs in loads of bounded size."""

import math
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from crowdtone.folders import Folder
from crowdtone.schemas import TABLE_SCHEMAS
from crowdtone.session import work_folder
from crowdtone.sources.tables import read_table, stream_folder, table_path

LOAD_BYTES = 256 * 2**30


class BackfillSource(Protocol):
    """Historical rows used to backfill a streaming job."""

    def stream(self) -> DataFrame:
        """Stream the rows that have landed."""

    def land(self) -> Iterator[str]:
        """Make more rows available on each iteration and yield their path."""

    def discard(self) -> None:
        """Delete any staged copy of the rows. Call once every job has consumed them."""


class InPlaceBackfill:
    """Streams a table's files in place, in no particular order."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._name = name

    def stream(self) -> DataFrame:
        """Stream the table, at most one load per micro-batch."""
        reader = self._spark.readStream.schema(TABLE_SCHEMAS[self._name])
        # The file stream source accepts a single file only if its path is a glob pattern.
        pattern = table_path(self._data_dir, f"{{{self._name}}}")
        return reader.option("maxBytesPerTrigger", LOAD_BYTES).parquet(pattern)

    def land(self) -> Iterator[str]:
        """Yield the table path once, since all rows are already available."""
        yield table_path(self._data_dir, self._name)

    def discard(self) -> None:
        """Do nothing, since nothing was copied."""


class OrderedBackfill:
    """Lands rows in an inbox folder in ascending order of the integer `load_number`.

    A file stream orders files by modification time, regardless of their contents. The rows are
    therefore first staged in the shared folder, partitioned by load. Pass only the rows and columns
    that the job uses.
    """

    def __init__(self, rows: DataFrame, load_number: Column) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema.toDDL()
        self._folder = Folder(self._spark, work_folder(self._spark, "backfill"))
        rows.withColumn("load", load_number).write.partitionBy("load").parquet(
            self._folder / "waiting"
        )
        self._folder.create("inbox")

    def stream(self) -> DataFrame:
        """Stream the rows that have landed."""
        return stream_folder(self._spark, self._folder / "inbox", self._schema)

    def land(self) -> Iterator[str]:
        """Move the next load into the inbox on each iteration and yield its path."""
        load_dirs = self._folder.names("waiting")
        for load_dir in sorted(
            load_dirs, key=lambda name: int(name.removeprefix("load="))
        ):
            self._folder.rename(f"waiting/{load_dir}", f"inbox/{load_dir}")
            yield self._folder / f"inbox/{load_dir}"

    def discard(self) -> None:
        """Delete the copied rows from the inbox."""
        self._folder.discard("inbox")


def prepare_ordered_backfill(
    spark: SparkSession,
    data_dir: str,
    name: str,
    order: str,
    needed: Callable[[DataFrame], DataFrame],
) -> BackfillSource:
    """Build a backfill source for a job that keeps the first row by `order`.

    Such a job sorts within each batch, so a table that fits in one batch is read in place. A larger
    table is pruned with `needed` and then range-partitioned into loads.
    """
    loads = load_count(spark, table_path(data_dir, name))
    if loads <= 1:
        return InPlaceBackfill(spark, data_dir, name)
    rows = needed(read_table(spark, data_dir, name))
    return OrderedBackfill(rows, assign_load_number(rows, order, loads))


def load_count(spark: SparkSession, path: str) -> int:
    """Return the number of loads needed for the data at `path`."""
    return math.ceil(Folder(spark, path).size() / LOAD_BYTES)


def assign_load_number(rows: DataFrame, order: str, loads: int) -> Column:
    """Return a column that assigns each row to one of up to `loads` ranges of similar size.

    The range key `order` is an integer SQL expression. Rows with equal keys share a load.
    """
    percentiles = ", ".join(f"{load / loads}D" for load in range(1, loads + 1))
    (quantiles,) = rows.selectExpr(
        f"percentile_approx({order}, array({percentiles}))"
    ).first()
    bounds = ", ".join(f"{bound}L" for bound in sorted(set((quantiles or [])[:-1])))
    return expr(f"size(filter(array({bounds}), cut -> {order} > cut))")
