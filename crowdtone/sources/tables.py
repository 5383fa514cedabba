"""Readers for the input tables, which always use their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crowdtone.schemas import TABLE_SCHEMAS
from crowdtone.session import enable_skew_join_optimization


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in `data_dir`; it may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return read_with_table_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet from `path` using the declared schema of `table_name`."""
    enable_skew_join_optimization(spark)
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_paths(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet from `paths`, or return an empty DataFrame if there are none."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(array() AS array<struct<{schema}>>))")
        .limit(0)
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream files from a folder recursively, oldest first, up to `max_files` per micro-batch."""
    enable_skew_join_optimization(spark)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path, file_format)
