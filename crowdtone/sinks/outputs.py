"""Outputs that each run or refresh overwrites, stored in named subfolders of a job's folder."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crowdtone.folders import Folder, make_staging_name
from crowdtone.operators.companies import digest_lines
from crowdtone.operators.report import render_report_lines
from crowdtone.settings import AdviceRule
from crowdtone.sources.tables import read_paths

logger = logging.getLogger(__name__)

REPORT_TABLE = "report"
REPORT_TEXT = "report_text"
DIGEST_TABLE = "digest"
DIGEST_TEXT = "digest_text"

# Replaced outputs from earlier runs are moved here. Only their owner may delete them.
REPLACED_DIR = "_replaced"

_written_in_this_run: set[str] = set()


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[Folder]:
    """Yield an empty staging folder whose entries replace those in `folder` on success.

    Readers see the old outputs until all new ones are written. If the block fails, the old outputs
    stay in place.
    """
    target = Folder(spark, folder)
    staging_name = make_staging_name()
    try:
        yield Folder(spark, target / staging_name)
        for name in target.names(staging_name):
            _promote_staged_output(target, f"{staging_name}/{name}", name)
    finally:
        target.discard(staging_name)


def save_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return the saved rows."""
    with replacing(df.sparkSession, folder) as staging:
        df.write.parquet(staging / name, partitionBy=partition_by)
    return _read_saved_table(df, f"{folder}/{name}")


def save_partitions(
    df: DataFrame, folder: str, name: str, partition_col: str
) -> DataFrame:
    """Overwrite only the partitions present in `df` and return the full table."""
    with replacing(df.sparkSession, f"{folder}/{name}") as staging:
        # Rebalancing writes few files per partition while still splitting oversized partitions.
        df.hint("rebalance", partition_col).write.parquet(
            staging.path, partitionBy=partition_col
        )
    return _read_saved_table(df, f"{folder}/{name}").select(*df.columns)


def save_lines(lines: DataFrame, folder: str, name: str) -> None:
    """Overwrite a UTF-8 text output with the already sorted `line` column.

    Large outputs span several numbered part files.
    """
    with replacing(lines.sparkSession, folder) as staging:
        lines.select("line").write.text(staging / name)


def save_report(
    report: DataFrame, folder: str, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Overwrite the report table and the text report together, and return the saved table.

    `report` must come directly from the ranking step, which leaves the rows sorted.
    """
    with replacing(report.sparkSession, folder) as staging:
        report.write.parquet(staging / REPORT_TABLE)
        render_report_lines(report, rule).select("line").write.text(
            staging / REPORT_TEXT
        )
    return _read_saved_table(report, f"{folder}/{REPORT_TABLE}")


def save_digest(digest: DataFrame, folder: str) -> DataFrame:
    """Overwrite the digest table and its three text lists together, and return the saved table."""
    with replacing(digest.sparkSession, folder) as staging:
        digest.write.parquet(staging / DIGEST_TABLE)
        lines = digest_lines(_read_saved_table(digest, staging / DIGEST_TABLE))
        lines.select("line").write.text(staging / DIGEST_TEXT)
    return _read_saved_table(digest, f"{folder}/{DIGEST_TABLE}")


def last_saved(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read the last saved table, or return an empty DataFrame if it does not exist yet."""
    outputs = Folder(spark, folder)
    return read_paths(spark, [outputs / name] if outputs.exists(name) else [], schema)


def _read_saved_table(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _promote_staged_output(folder: Folder, staged_path: str, name: str) -> None:
    backup_path = f"{REPLACED_DIR}/{name}.{uuid.uuid4().hex}"
    if existed := folder.exists(name):
        folder.create(REPLACED_DIR)
        folder.rename(name, backup_path)
    try:
        folder.rename(staged_path, name)
    finally:
        if existed and not folder.exists(name):
            folder.rename(backup_path, name)
    if existed and folder / name in _written_in_this_run:
        folder.discard(backup_path)
    _written_in_this_run.add(folder / name)
    logger.info("wrote %s", folder / name)
