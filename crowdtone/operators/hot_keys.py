"""Data skew helpers that prevent a hot key from overloading a single task."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from crowdtone.session import get_shuffle_partitions

MAX_BROADCAST_GROUPS = 20_000
MAX_BROADCAST_BYTES = 16 * 2**20


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **values: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to every row, equivalent to a window partitioned by `key`.

    Each value pairs an aggregate function (`min`, `max` or `sum`) with a SQL expression. Groups are
    salted by the column `salt_by`, so only their partial aggregates are shuffled to a single task.
    """
    salt = expr(
        f"pmod(xxhash64({salt_by}), {4 * get_shuffle_partitions(rows.sparkSession)})"
    )
    salted = rows.withColumn("_salt", salt)
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(
            expr(f"{function}({value}) AS {name}")
            for name, (function, value) in values.items()
        )
    )
    final_aggs = {
        name: expr(f"{function}({name}) OVER (PARTITION BY {key})")
        for name, (function, _) in values.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "_salt"]).drop(
        "_salt"
    )


def repartition_groups(
    rows: DataFrame, sizes: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Filter rows to the groups in `sizes` and repartition by key, splitting oversized groups.

    `sizes` has the key and a `size`. A group too large for one task is salted into buckets by the
    column `salt_by`. Only a few groups per task can be that large, which bounds the broadcast.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    (total_size,) = sizes.selectExpr("coalesce(sum(size), 1)").first()
    salt_counts = sizes.selectExpr(
        key, f"size * {4 * num_partitions} div {total_size} + 1 AS _shares"
    )
    salted_keys = salt_counts.selectExpr(
        key, "explode(sequence(0, _shares - 1)) AS _share"
    )
    return (
        rows.join(F.broadcast(salt_counts.filter("_shares > 1")), key, "left")
        .withColumn("_share", expr(f"pmod(xxhash64({salt_by}), coalesce(_shares, 1))"))
        .repartition(num_partitions, key, "_share")
        .join(salted_keys, [key, "_share"], "left_semi")
        .select(*rows.columns)
    )


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size_col: str,
    broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Left-join rows with a skewed join key to a materialized table with one row per `key`.

    `size_col` holds the row count of each key. The `broadcast` largest groups are broadcast.
    Every other group holds under 1 / `broadcast` of the rows, so it is safe to shuffle.
    """
    if groups.count() <= broadcast:
        return rows.join(F.broadcast(groups), key, "left")
    values = [column for column in groups.columns if column != key]
    hot_groups = groups.orderBy(desc(size_col), key).limit(broadcast)
    shuffle_groups = groups.select(
        key, expr("0L AS _salt"), struct(*values).alias("_small")
    )
    # Salt the rows already matched by the broadcast join so they do not skew the second join.
    salt = when(col("_large").isNull(), 0).otherwise(xxhash64(*rows.columns))
    return (
        rows.join(
            F.broadcast(hot_groups.select(key, struct(*values).alias("_large"))),
            key,
            "left",
        )
        .withColumn("_salt", salt)
        .join(shuffle_groups, [key, "_salt"], "left")
        .select(
            *rows.columns, *(coalesce("_large", "_small")[v].alias(v) for v in values)
        )
    )


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join rows to a lookup table of any size when the hot keys are unknown.

    A table of up to `broadcast_bytes` is broadcast. Otherwise the rows are salted and only their
    distinct (key, salt) pairs are joined to the table, which requires scanning the rows twice.
    """
    (table_bytes,) = table.selectExpr("sum(octet_length(string(struct(*))))").first()
    if (table_bytes or 0) <= broadcast_bytes:
        return rows.join(F.broadcast(table), keys, how)
    num_salts = lit(4 * get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), num_salts))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(table, keys)
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def deduplicate_locally(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate a stream by `keys` within each Arrow batch, keeping the first row by `order`.

    Use this before a global deduplication. Spark pre-aggregates batch DataFrames automatically, but
    on a stream it shuffles every duplicate to the single task that holds the key's state.
    """
    if not rows.isStreaming:
        return rows
    return rows.mapInArrow(
        partial(_deduplicate_arrow_batches, keys, order), rows.schema
    )


def deduplicate_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by `keys`."""
    return deduplicate_locally(rows, keys).dropDuplicates(list(keys))


def _deduplicate_arrow_batches(
    keys: Sequence[str], order: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if order:
            batch = batch.sort_by([(column, "ascending") for column in order])
        indexed = pa.table(
            {"_row": np.arange(len(batch)), **{key: batch[key] for key in keys}}
        )
        first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_indices["_row_min"].combine_chunks())
