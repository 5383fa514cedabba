"""Burst detection: gap-based sessionization of the posts about each organisation.

A session window would sort all posts for a hot key in one task. Instead, posts are grouped into
time buckets as wide as the maximum gap. Posts in a bucket always belong to the same burst, so each
bucket is a plain aggregate and only buckets are sorted: at most one row per entity and bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from crowdtone.functions.times import is_valid_epoch
from crowdtone.functions.tone import normalize_tone
from crowdtone.operators.scoring import count_mentions_per_post


def aggregate_burst_buckets(tagged: DataFrame, max_gap: int) -> DataFrame:
    """Aggregate posts with a known tone by entity and time bucket (`cell`) of `max_gap` seconds."""
    valid_posts = tagged.filter(is_valid_epoch()).filter(isnotnull(normalize_tone()))
    return (
        count_mentions_per_post(valid_posts)
        .groupBy("entity", expr(f"floor(created_utc) div {max_gap} AS cell"))
        .agg(
            expr("min(created_utc) AS earliest"),
            expr("max(created_utc) AS latest"),
            expr("count(*) AS posts"),
            expr("sum(mentions) AS mentions"),
        )
    )


def merge_burst_buckets(buckets: DataFrame, max_gap: int, min_posts: int) -> DataFrame:
    """Merge adjacent time buckets into bursts, and keep bursts with at least `min_posts` posts."""
    over_clause = "OVER (PARTITION BY entity ORDER BY cell)"
    return (
        buckets.selectExpr("*", f"earliest - lag(latest) {over_clause} AS pause")
        .selectExpr("*", f"count_if(pause > {max_gap}) {over_clause} AS burst")
        .groupBy("entity", "burst")
        .agg(
            expr("floor(min(earliest)) AS first_utc"),
            expr("floor(max(latest)) AS last_utc"),
            expr("sum(posts) AS posts"),
            expr("sum(mentions) AS mentions"),
        )
        .filter(f"posts >= {min_posts}")
        .drop("burst")
    )
