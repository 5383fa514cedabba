"""Test correctness and partition balance when one hot key accounts for a third of all rows."""

import pytest
from pyspark.sql.functions import asc, count, spark_partition_id

from crowdtone.operators.hot_keys import (
    repartition_groups,
    join_skewed_groups,
    join_lookup_table,
    with_group_aggregates,
)
from crowdtone.operators.ordering import with_group_position
from crowdtone.session import overridden
from tests.comparison import collect_sorted_tuples


@pytest.fixture
def rows(spark, many_partitions):
    cluster_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, cluster_settings):
        yield spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")


def get_max_partition_share(df):
    sizes = df.groupBy(spark_partition_id()).agg(count(df.columns[-1])).collect()
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


def test_group_aggregates_match_window_functions(rows):
    actual = with_group_aggregates(
        rows, "key", "id", lowest=("min", "id"), size=("sum", "1")
    )
    window = "OVER (PARTITION BY key)"
    expected = rows.selectExpr("key", "id", f"min(id) {window}", f"count(*) {window}")
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)
    assert get_max_partition_share(actual) < 0.2


def test_repartition_splits_only_large_groups(rows):
    sizes = rows.filter("key <> 7").groupBy("key").agg(count("*").alias("size"))
    actual = repartition_groups(rows, sizes, "key", "id")
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        rows.filter("key <> 7")
    )
    assert get_max_partition_share(actual) < 0.2
    partition_counts = (
        actual.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert collect_sorted_tuples(partition_counts.filter("count > 1"), "key") == [(-1,)]


def test_row_numbering_spreads_hot_key_across_partitions(rows):
    assert (
        get_max_partition_share(with_group_position(rows, ["key"], [asc("id")])) < 0.25
    )


def test_skew_aware_joins_match_regular_join(spark):
    df = spark.range(200).selectExpr("id", "if(id < 100, 0, id % 20) AS key")
    groups = df.filter("key < 15").groupBy("key").count()
    columns = ("id", "key", "count")
    expected = collect_sorted_tuples(df.join(groups, "key", "left"), *columns)
    assert (
        collect_sorted_tuples(
            join_skewed_groups(df, groups, "key", "count", broadcast=3), *columns
        )
        == expected
    )
    for limit in (0, 1_000):
        assert (
            collect_sorted_tuples(
                join_lookup_table(df, groups, ["key"], "left", limit), *columns
            )
            == expected
        )
