"""Queries that clean, combine, search and publish posts."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.jobs.archive import publish_archive
from crowdtone.jobs.upserts import CurrentPosts
from crowdtone.operators import posts
from crowdtone.plans import inputs
from crowdtone.schemas import POST_COLUMNS
from crowdtone.session import work_folder
from crowdtone.settings import POST_TOPIC
from crowdtone.sinks.outputs import save_table
from crowdtone.sources import backfill
from crowdtone.sources.tables import read_with_table_schema, read_table, table_path


def normalize_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive into typed posts, keeping the first record with a body for each id."""
    return posts.normalize_archive(read_table(spark, data_dir, "archive_posts"))


def dedup_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed posts, keeping the first poll of each."""
    return inputs.load_feed_posts(spark, data_dir).drop("fetched_at")


def combine_post_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write live and archived posts to a single table, deduplicated by id."""
    combined = posts.combine_with_overlap(*inputs.load_post_sources(spark, data_dir))
    return save_table(combined, work_folder(spark, "combined"), "posts")


def newest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 newest posts per community."""
    normalized = posts.normalize_community(
        inputs.load_feed_posts(spark, data_dir).filter("community IS NOT NULL")
    )
    ranked_posts = posts.newest_posts(normalized, within=["community"])
    return ranked_posts.select("id", "community", "position", "title", "created_utc")


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 newest live or archived posts containing the watched keyword."""
    matches = posts.search_sources(
        *inputs.load_post_sources(spark, data_dir), inputs.WATCHED_KEYWORD
    )
    return matches.select("id", "position", "source", "title", "created_utc")


def next_unseen_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next 100 archived posts that an interrupted load would publish on resume."""
    ingested_ids = read_table(spark, data_dir, "ingested_ids")
    return posts.next_unseen_posts(normalize_archive(spark, data_dir), ingested_ids)


def archive_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load by publishing the archived posts not in `ingested_ids`."""
    return publish_archive(
        read_table(spark, data_dir, "archive_posts"),
        inputs.create_topic(spark, POST_TOPIC),
        work_folder(spark, "archive-load"),
        published=read_table(spark, data_dir, "ingested_ids"),
    )


def current_posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert feed polls into a table holding the latest state of each post."""
    polls = read_table(spark, data_dir, "feed_polls").filter("id <> ''")
    table = CurrentPosts(spark, work_folder(spark, "current-posts"))
    num_loads = max(2, backfill.load_count(spark, table_path(data_dir, "feed_polls")))
    source = backfill.OrderedBackfill(
        polls, backfill.assign_load_number(polls, "fetch_id", num_loads)
    )
    for load_path in source.land():
        table.apply(read_with_table_schema(spark, load_path, "feed_polls"))
    source.discard()
    return table.read().select(*POST_COLUMNS, "community", "fetch_id", "polls")
