"""Test that stored tables stay consistent when a write is retried or fails partway through."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from crowdtone.operators.report import build_advice_report
from crowdtone.schemas import TOTALS_SCHEMA
from crowdtone.session import (
    SHARED_FOLDER_SETTING,
    overridden,
    get_shared_folder,
    get_shuffle_partitions,
    work_folder,
)
from crowdtone.sinks.batch_log import BatchLog
from crowdtone.sinks.kept_table import VersionedTable
from crowdtone.sinks.outputs import REPLACED_DIR, save_report, save_table
from tests.comparison import read_text_output, collect_sorted_tuples
from tests.faults import InjectedFailure, fail_after
from tests.samples import make_df

SCHEMA = "week bigint, amount bigint"


def make_failing_df(spark):
    amount_expr = "if(id = 3, bigint(raise_error('stopped')), id) AS amount"
    return spark.range(4, numPartitions=4).selectExpr("id AS week", amount_expr)


def add(rows):
    return rows.groupBy("week").sum("amount").toDF("week", "amount")


def test_batch_append_is_idempotent_and_atomic(spark, folder):
    log = BatchLog(spark, folder, SCHEMA)
    assert log.read().collect() == []
    log.append(0, make_df(spark, SCHEMA, [(1, 1)]))
    log.append(0, make_df(spark, SCHEMA, [(1, 1)]))
    with pytest.raises(Exception, match="stopped"):
        log.append(1, make_failing_df(spark))
    assert (log.batches(), log.read().collect()) == (["0"], [(1, 1)])


def test_merge_is_idempotent_and_atomic(spark, folder):
    def open_table():
        return VersionedTable(spark, folder, SCHEMA, add)

    open_table().merge(0, make_df(spark, SCHEMA, [(1, 1), (2, 2)]))
    for _ in range(2):
        open_table().merge(1, make_df(spark, SCHEMA, [(2, 5)]))
    with pytest.raises(Exception, match="stopped"):
        open_table().merge(2, make_failing_df(spark))
    assert (open_table().version, collect_sorted_tuples(open_table().read())) == (
        1,
        [(1, 1), (2, 7)],
    )


def test_compaction_is_infrequent_and_preserves_previous_run_files(spark, folder):
    VersionedTable(spark, folder, SCHEMA, add).merge(
        0, make_df(spark, SCHEMA, [(1, 1), (2, 1)])
    )
    previous_run_paths = list(Path(folder).rglob("*"))
    table = VersionedTable(spark, folder, SCHEMA, add, lookup_by="week")
    compaction_versions = []
    for version in range(1, 11):
        snapshot = table.read()
        table.merge(version, make_df(spark, SCHEMA, [(2, 1)]))
        assert collect_sorted_tuples(snapshot) == [(1, 1), (2, version)]
        if spark.read.parquet(f"{folder}/v{version}-*").filter("week = 1").count():
            compaction_versions.append(version)
    assert compaction_versions == [1, 3, 7]
    assert table.read(
        among=make_df(spark, "week bigint", [(2,), (2,), (3,)])
    ).collect() == [(2, 11)]
    assert all(path.exists() for path in previous_run_paths)
    layers = sorted(path.name.split("-")[0] for path in Path(folder).glob("v*"))
    assert layers == ["v0", "v10", "v7", "v9"]


def test_key_lookup_prunes_buckets(spark, folder):
    table = VersionedTable(
        spark, folder, SCHEMA, add, lookup_by="week", bucket_bytes=2_000
    )
    for version in range(2):
        table.merge(
            version, spark.range(3_000).selectExpr("id AS week", "1L AS amount")
        )
    matched = table.read(among=make_df(spark, "week bigint", [(7,), (-1,)]))
    assert matched.collect() == [(7, 2)] and table.read().count() == 3_000
    assert len(matched.inputFiles()) <= 2 < 8 <= len(table.read().inputFiles())


def test_failed_refresh_preserves_previous_report(spark, folder):
    def refresh_report(mentions):
        save_report(
            build_advice_report(
                make_df(spark, TOTALS_SCHEMA, [("Altura", mentions, 0, 0, 1)])
            ),
            folder,
        )

    refresh_report(10)
    for failure_point in [(DataFrameWriter, "parquet"), (DataFrameWriter, "text")]:
        with fail_after(*failure_point), pytest.raises(InjectedFailure):
            refresh_report(20)
    with pytest.raises(Exception, match="stopped"):
        save_table(make_failing_df(spark), folder, "report")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{folder}/report"), "mentions"
    ) == [(10,)]
    assert "numbers: 10" in read_text_output(Path(folder, "report_text"))
    assert sorted(path.name for path in Path(folder).iterdir()) == [
        "report",
        "report_text",
    ]


def test_overwrite_backs_up_previous_run_output(spark, folder):
    spark.range(1).write.parquet(f"{folder}/table")
    for row_count in (2, 3):
        assert save_table(spark.range(row_count), folder, "table").count() == row_count
    (backup_path,) = Path(folder, REPLACED_DIR).iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 1


@pytest.mark.parametrize(("master", "width"), [("yarn", 200), ("local[2]", 2)])
def test_shuffle_partitions_are_not_limited_by_initial_cluster_size(master, width):
    session = Mock(
        **{"sparkContext.master": master, "sparkContext.defaultParallelism": 2}
    )
    session.conf.get = lambda key, default="200": default
    assert get_shuffle_partitions(session) == width


def test_work_folder_uses_configured_shared_folder(spark, folder):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {SHARED_FOLDER_SETTING: folder}):
            assert work_folder(spark, "test").startswith(f"{folder}/test-")


def make_session_without_folder(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_session_without_folder(master))


def test_local_session_creates_default_shared_folder():
    session = make_session_without_folder("local[2]")
    folder = get_shared_folder(session)
    assert Path(folder).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
