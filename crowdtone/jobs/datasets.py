"""Precomputed tables for downstream analyses."""

from datetime import date

from pyspark.sql import DataFrame

from crowdtone.functions.text import project_spans
from crowdtone.operators.history import daily_sentiment
from crowdtone.operators.scoring import Annotator, Scorer
from crowdtone.operators.sketches import build_daily_reach_sketches, estimate_reach
from crowdtone.operators.totals import posts_by_entity
from crowdtone.sinks.outputs import save_partitions, save_table


def store_scored_posts(posts: DataFrame, folder: str, scorer: Scorer) -> DataFrame:
    """Overwrite `scored_posts` with each post's text, entities, tone and weight."""
    scored = scorer.score(posts).withColumn("entities", project_spans())
    return save_table(
        scored.select("id", "text", "entities", "label", "weight"),
        folder,
        "scored_posts",
    )


def store_entity_index(tagged_posts: DataFrame, folder: str) -> DataFrame:
    """Overwrite `entity_index`, range-partitioned by entity so that lookups read few files."""
    return save_table(posts_by_entity(tagged_posts), folder, "entity_index")


def store_daily_sentiment(
    posts: DataFrame, folder: str, scorer: Scorer, target_day: date | None = None
) -> DataFrame:
    """Write `daily_sentiment` partitioned by day and return the full table.

    If `target_day` is set, only that partition is overwritten, even when the new data is empty.
    """
    name = "daily_sentiment"
    daily_df = daily_sentiment(posts, scorer, target_day)
    if target_day is None:
        return save_partitions(daily_df, folder, name, "day")
    save_table(daily_df.drop("day"), f"{folder}/{name}", f"day={target_day}")
    stored_df = posts.sparkSession.read.schema(daily_df.schema).parquet(
        f"{folder}/{name}"
    )
    return stored_df.select(*daily_df.columns)


def store_reach(polls: DataFrame, folder: str, find_entities: Annotator) -> DataFrame:
    """Overwrite the polled days in `reach_sketches` and estimate reach across all partitions."""
    sketches = build_daily_reach_sketches(polls, find_entities)
    return estimate_reach(save_partitions(sketches, folder, "reach_sketches", "day"))
