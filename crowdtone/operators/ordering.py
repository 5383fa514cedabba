"""Skew-resistant deduplication, top-N selection, row numbering and running aggregates.

A standard window sends each group to a single task, and one entity or post id may account for a
large share of all rows.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, spark_partition_id

from crowdtone.session import materialize, get_shuffle_partitions

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {2**33}"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def first_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the first row per key by `order`, an ORDER BY list. Tied rows must be exact duplicates.

    Spark plans this as a window group limit: each task keeps one row per key before the shuffle, so
    a hot key costs one row per task. Unlike aggregating whole rows, this allows column pruning.
    """
    row_number = expr(f"row_number() OVER (PARTITION BY {key} ORDER BY {order})")
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows, per group or overall, with their `position`."""
    # Up to this threshold, Spark applies the limit within each task before the shuffle.
    group_limit_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > group_limit_threshold:
        if group_cols:
            ranked = with_group_position(rows, group_cols, order).drop("group_size")
        else:
            ranked = with_position(rows, order)
    else:
        candidates = rows if group_cols else rows.orderBy(*order).limit(limit)
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        ranked = candidates.withColumn("position", row_number)
    return ranked.filter(f"position <= {limit}").withColumn(
        "position", expr("int(position)")
    )


def with_position(
    rows: DataFrame, order: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Sort globally and add a 1-based row number. Only per-partition counts are collected."""
    partitioned = _materialize_sorted_ranges(rows, order)
    offset_sql, _ = compute_partition_offsets(partitioned, "_range")
    return partitioned.withColumn(output_col, expr(f"{offset_sql} + _row + 1")).drop(
        "_range", "_row"
    )


def compute_partition_offsets(rows: DataFrame, partition_col: str) -> tuple[str, int]:
    """Return a SQL expression for each partition's starting row offset, and the total row count.

    `partition_col` must contain small non-negative integers.
    """
    sizes = dict(rows.groupBy(partition_col).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_col}]",
        sum(sizes.values()),
    )


def with_partition_row_index(rows: DataFrame) -> DataFrame:
    """Add each row's partition id as `_range` and its index within the partition as `_row`."""
    return rows.selectExpr(
        "*", "spark_partition_id() AS _range", f"{_ROW_INDEX_IN_PARTITION} AS _row"
    )


def with_group_position(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add a 1-based `position` within each group, and `group_size`. Group keys must not be null.

    Rows are numbered within sorted range partitions, and the output keeps that partitioning.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    local_window = Window.partitionBy("_range", *group_cols)
    partitioned = materialize(
        rows.repartitionByRange(num_partitions, *group_cols, *order)
        .withColumn("_range", spark_partition_id())
        .repartitionById(num_partitions, "_range")
        .withColumn(
            "_place",
            count("*").over(
                local_window.orderBy(*order).rowsBetween(*_CUMULATIVE_FRAME)
            ),
        )
        .withColumn("_size", count("*").over(local_window))
    )
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    offsets = partitioned.filter("_place = 1").selectExpr(
        *group_cols,
        "_range",
        f"sum(_size) OVER ({group_window} ORDER BY _range) - _size AS _before",
        f"sum(_size) OVER ({group_window}) AS _whole",
        f"count(*) OVER ({group_window}) > 1 AS _crosses",
    )
    # Only one group can span each boundary, so the broadcast has at most two rows per partition.
    return partitioned.join(
        broadcast(offsets.filter("_crosses")), [*group_cols, "_range"], "left"
    ).selectExpr(
        *rows.columns,
        "coalesce(_before, 0) + _place AS position",
        "coalesce(_whole, _size) AS group_size",
    )


def with_running_sums(
    rows: DataFrame, key: str, order: str, columns: Sequence[str]
) -> DataFrame:
    """Add exclusive (`before_<column>`) and inclusive (`after_<column>`) running sums per key.

    A row's `before_` value is bitwise identical to the previous row's `after_` value.
    """
    over_preceding = "OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    local_sql = ", ".join(
        f"coalesce(sum({c}) {over_preceding}, 0) AS {c}" for c in columns
    )
    carry_sql = ", ".join(
        f"sum(_local.{c} + {c}) {over_preceding} AS {c}" for c in columns
    )
    return _prefix_scan(
        rows, [key], order, f"struct({local_sql})", f"struct({carry_sql})"
    ).selectExpr(
        *rows.columns,
        *(f"coalesce(_carry.{c}, 0) + _local.{c} AS before_{c}" for c in columns),
        *(
            f"coalesce(_carry.{c}, 0) + (_local.{c} + {c}) AS after_{c}"
            for c in columns
        ),
    )


def with_lag(
    rows: DataFrame, keys: Sequence[str], order: str, value_sql: str
) -> DataFrame:
    """Add `previous`, the per-key lag of the expression `value_sql`, which must never be null."""
    lag_sql = f"lag({value_sql}) OVER ({{}})"
    scanned = _prefix_scan(rows, keys, order, lag_sql, lag_sql)
    return scanned.selectExpr(*rows.columns, "coalesce(_local, _carry) AS previous")


def _prefix_scan(
    rows: DataFrame, keys: Sequence[str], order: str, local_sql: str, carry_sql: str
) -> DataFrame:
    """Range-partition rows and add two window expressions, replacing `{}` with the window spec.

    `_local` is evaluated over a key's rows within one partition. `_carry` is evaluated over the
    key's last row in each partition, and is null in the key's first partition.
    """
    local_window = f"PARTITION BY {', '.join(keys)}, _range ORDER BY {order}"
    carry_window = f"PARTITION BY {', '.join(keys)} ORDER BY _range"
    partitioned = materialize(
        rows.repartitionByRange(*keys, order)
        .withColumn("_range", spark_partition_id())
        .selectExpr(
            "*",
            f"{local_sql.replace('{}', local_window)} AS _local",
            f"lead(_range) OVER ({local_window}) IS NULL AS _last",
        )
    )
    carry_values = partitioned.filter("_last").selectExpr(
        *keys,
        "_range",
        f"{carry_sql.replace('{}', carry_window)} AS _carry",
        f"row_number() OVER ({carry_window}) > 1 AS _continues",
    )
    # Only one key can span each boundary, so the broadcast has fewer rows than there are partitions.
    return partitioned.join(
        broadcast(carry_values.filter("_continues")), [*keys, "_range"], "left"
    )


def _materialize_sorted_ranges(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled. Materializing the sorted rows pins them, so that counting
    # and numbering see the same partitions even if an executor is lost in between.
    return materialize(with_partition_row_index(rows.orderBy(*order)))
