"""Approximate aggregations using bounded-memory sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from crowdtone.functions.text import distinct_orgs
from crowdtone.functions.times import timestamp_to_utc_date
from crowdtone.operators.posts import normalize_community
from crowdtone.operators.scoring import Annotator, with_text

# 2^13 HyperLogLog registers: at most 8 KiB per sketch and a standard error of about 1.2%.
REACH_PRECISION = 13

# Frequency sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 64


def build_daily_reach_sketches(polls: DataFrame, find_entities: Annotator) -> DataFrame:
    """Build HyperLogLog sketches of distinct posts and communities per entity and fetch date.

    Sketches ignore duplicates, so polls need no deduplication and no text is shuffled.
    """
    annotated = find_entities(with_text(polls.filter("id <> ''")))
    mentions = annotated.withColumn("entity", explode(distinct_orgs()))
    return mentions.groupBy(
        timestamp_to_utc_date("fetched_at").alias("day"), "entity"
    ).agg(
        hll_sketch_agg("id", REACH_PRECISION).alias("posts"),
        # Sketches skip empty strings, so add a prefix to count a community with an empty name.
        hll_sketch_agg(expr("'/' || lower(community)"), REACH_PRECISION).alias(
            "communities"
        ),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct `posts` and `communities` per entity."""
    return sketches.groupBy("entity").agg(
        *(
            hll_sketch_estimate(hll_union_agg(c)).alias(c)
            for c in ("posts", "communities")
        )
    )


def find_frequent_entities(mentions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all entities with at least `min_share` of mentions, none below half that.

    Memory use depends only on `min_share`. Count error is below `min_share` / 4 of total mentions.
    """
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = mentions.groupBy(
        expr(f"spark_partition_id() % {_MERGE_GROUPS}")
    ).agg(
        expr(f"approx_top_k_accumulate(entity, {max_tracked}) AS sketch"),
        expr("count(*) AS mentions"),
    )
    # Combining fails on empty input. Unlike a global aggregate, a constant group is never empty.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            expr("sum(mentions) AS total_mentions"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_mentions")
        .selectExpr("item AS entity", "count AS mentions", "total_mentions")
        .filter(f"mentions >= {0.75 * min_share}D * total_mentions")
    )


def estimate_engagement_quantiles(posts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of votes, comments and ingestion latency per community.

    `posts` must contain each post's first poll. Relative rank error is at most 1 / `accuracy`.
    """
    metrics = normalize_community(posts).selectExpr(
        "community",
        "double(score) AS score",
        "double(comms_num) AS comms_num",
        "unix_seconds(fetched_at) - created_utc AS delay_seconds",
    )
    return (
        metrics.unpivot("community", None, "metric", "value")
        .filter("abs(value) < double('inf')")
        .groupBy("community", "metric")
        .agg(
            expr("count(*) AS posts"),
            expr(
                f"percentile_approx(value, array(0.5D, 0.9D, 0.99D), {accuracy}) AS q"
            ),
        )
        .selectExpr(
            "community", "metric", "posts", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
