"""Test row numbering and running sums across range partitions against a sorted Python list."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import asc, desc

from crowdtone.operators.ordering import (
    first_per_key,
    top_n_per_group,
    with_group_position,
    with_position,
    with_lag,
    with_running_sums,
)
from tests.comparison import collect_sorted_tuples
from tests.samples import make_df

pytestmark = pytest.mark.usefixtures("many_partitions")

rng = random.Random(1)
ROWS = [
    (rng.choice(["hot", "hot", f"{rng.randrange(40)}", "z"]), number, rng.gauss(0, 1))
    for number in rng.sample(range(10**6), 3000)
]
GROUPS = [list(group) for _, group in groupby(sorted(ROWS), key=lambda row: row[0])]


@pytest.fixture
def rows(spark):
    return make_df(spark, "key string, number bigint, value double", ROWS)


def test_positions_are_consecutive_across_partitions(rows):
    sorted_rows = sorted(ROWS, key=lambda row: -row[2])
    expected = sorted((*row, position) for position, row in enumerate(sorted_rows, 1))
    assert collect_sorted_tuples(with_position(rows, [desc("value")])) == expected


def test_positions_restart_in_each_group(rows):
    expected = [
        (*row, position, len(group))
        for group in GROUPS
        for position, row in enumerate(group, 1)
    ]
    assert (
        collect_sorted_tuples(with_group_position(rows, ["key"], [asc("number")]))
        == expected
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_with_small_and_large_limits(rows, limit):
    expected = [
        (*row, position)
        for group in GROUPS
        for position, row in enumerate(group[:limit], 1)
    ]
    assert (
        collect_sorted_tuples(top_n_per_group(rows, ["key"], [asc("number")], limit))
        == expected
    )
    expected_global = [
        (*row, position) for position, row in enumerate(sorted(ROWS)[:limit], 1)
    ]
    assert (
        collect_sorted_tuples(
            top_n_per_group(rows, [], [asc("key"), asc("number")], limit)
        )
        == expected_global
    )


def test_running_sums_are_continuous_across_partitions(rows):
    results = iter(
        collect_sorted_tuples(with_running_sums(rows, "key", "number", ["value"]))
    )
    for group in GROUPS:
        running_sum = 0.0
        for row in group:
            *input_values, sum_before, sum_after = next(results)
            assert (tuple(input_values), sum_before) == (row, running_sum)
            assert sum_after == pytest.approx(sum_before + row[2])
            running_sum = sum_after
    assert next(results, None) is None


def test_lag_crosses_partition_boundaries(rows):
    expected = [
        (*row, group[index - 1][2] if index else None)
        for group in GROUPS
        for index, row in enumerate(group)
    ]
    assert collect_sorted_tuples(with_lag(rows, ["key"], "number", "value")) == expected


def test_first_per_key_preserves_nulls(spark):
    df = make_df(
        spark, "key string, number int, text string", [("a", 2, "late"), ("a", 1, None)]
    )
    assert first_per_key(df, "key", "number").collect() == [("a", 1, None)]
