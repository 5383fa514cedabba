"""Mergeable quantile sketches of non-negative values, represented as DataFrames.

These are DDSketches (Masson et al., 2019): counts in buckets of geometrically growing width.
Merging adds counts, so it is exact and does not depend on how rows were partitioned. Sketches from
different days can be stored and merged later.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, ln, when

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `count` per group and non-empty `bucket`. Zeros go in the null bucket."""
    bucket = ceil(ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(col(value_col) >= 0).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and one column per quantile, accurate to `RELATIVE_ERROR`."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = expr(
        f"coalesce(2 * pow({_BUCKET_GROWTH_FACTOR}D, bucket) / {1 + _BUCKET_GROWTH_FACTOR}D, 0D)"
    )
    estimates = (
        F.min(when(col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    sketches_with_cdf = sketches.withColumn("reached", cdf)
    return sketches_with_cdf.groupBy(*keys).agg(
        F.sum("count").alias("count"), *estimates
    )
