"""Sentiment aggregations: mention counts and weight sums per tone.

Every aggregation here uses map-side partial aggregation, so a hot entity key shuffles only one
row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, expr

from crowdtone.operators.ordering import with_group_position
from crowdtone.operators.scoring import count_mentions_per_post, explode_distinct_orgs
from crowdtone.settings import TONES


def weight_sums(
    prefix: str = "", where: str = "true", weight: str = "weight"
) -> list[Column]:
    """Build one expression per tone that sums the weights with that `label`, defaulting to 0.0."""
    return [
        expr(
            f"coalesce(sum(if(label = '{t}' AND {where}, {weight}, 0)), 0) AS {prefix}{t}"
        )
        for t in TONES
    ]


def total_sums(prefix: str = "") -> list[Column]:
    """Build expressions that sum pre-aggregated mention counts and tone weights."""
    # Counts come from messages, so use try_sum: an overflow yields null instead of failing the job.
    return [
        expr(f"try_sum(mentions) AS {prefix}mentions"),
        *(expr(f"sum({tone}) AS {prefix}{tone}") for tone in TONES),
    ]


def count_mentions(mentions: DataFrame) -> DataFrame:
    """Return the unweighted mention count for each entity."""
    return mentions.groupBy("entity").agg(expr("count(*) AS mentions"))


def entity_sentiment(mentions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count mentions and sum their weights per tone, grouped by the `by` columns and entity.

    On a stream this keeps running totals in Spark's state store.
    """
    return mentions.groupBy(*by, "entity").agg(
        expr("count(*) AS mentions"), *weight_sums()
    )


def aggregate_sentiment(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count posts and sum their weights per tone. Return a single row if `by` is empty."""
    return posts.groupBy(*by).agg(expr("count(*) AS posts"), *weight_sums())


def add_totals(totals: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Sum partial totals computed from disjoint sets of posts."""
    return totals.groupBy(*by).agg(*total_sums())


def compute_post_contributions(scored_posts: DataFrame) -> DataFrame:
    """Return `mentions` and `contribution` (mentions * weight) for each post and `entity`."""
    return count_mentions_per_post(scored_posts).withColumn(
        "contribution", expr("mentions * weight")
    )


def posts_by_entity(tagged_posts: DataFrame) -> DataFrame:
    """Build an inverted index from organisations to the posts mentioning them, in arrival order.

    An entity's posts may not fit in one array, so each is a row with its `position` and the
    entity's post count in `posts`.
    """
    detail_columns = ("title", "score", "comms_num", "created_utc")
    entries = explode_distinct_orgs(tagged_posts).select(
        "entity", "post_no", *detail_columns
    )
    return with_group_position(entries, ["entity"], [asc("post_no")]).selectExpr(
        "entity", "post_no", "position", "group_size AS posts", *detail_columns
    )
