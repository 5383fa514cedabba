"""Normalize, deduplicate and filter posts from feed polls and archive records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, contains, expr, lit, lower

from crowdtone.functions.archive_values import parse_count, parse_time
from crowdtone.functions.text import concat_title_body, strip
from crowdtone.operators.ordering import first_per_key, top_n_per_group
from crowdtone.schemas import POST_COLUMNS

# Version ordering for polls of the same post: a greater value is a newer version.
POLL_VERSION = "struct(fetched_at, fetch_id)"


def normalize_feed(polls: DataFrame) -> DataFrame:
    """Map polls to the post schema plus community and fetch columns, dropping rows with no id."""
    return (
        polls.filter("id <> ''")
        .withColumnRenamed("num_comments", "comms_num")
        .select(*POST_COLUMNS, "community", "fetch_id", "fetched_at")
    )


def get_first_polls(polls: DataFrame) -> DataFrame:
    """Return the first ingested version of each polled post, ignoring later votes and edits."""
    return first_per_key(normalize_feed(polls), "id", "fetch_id")


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return the latest version of each polled post, regardless of ingestion order."""
    return newest_versions(normalize_feed(polls))


def newest_versions(posts: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the most recently fetched row."""
    return first_per_key(posts, "id", "fetched_at DESC, fetch_id DESC")


def normalize_community(posts: DataFrame) -> DataFrame:
    """Lowercase `community`, replacing null with an empty string."""
    return posts.withColumn("community", expr("lower(coalesce(community, ''))"))


def filter_community(posts: DataFrame, community: str) -> DataFrame:
    """Filter posts to one community, matched case-insensitively."""
    return posts.filter(lower("community") == lower(lit(community)))


def contains_keyword(keyword: str | None) -> Column:
    """Return a case-insensitive substring predicate on post text; always true with no `keyword`."""
    return (
        contains(lower(concat_title_body()), lower(lit(keyword)))
        if keyword
        else lit(True)
    )


def filter_keyword(posts: DataFrame, keyword: str | None) -> DataFrame:
    """Keep the posts that contain `keyword`."""
    return posts.filter(contains_keyword(keyword))


def drop_blank_text(posts: DataFrame) -> DataFrame:
    """Drop posts whose title and body are both empty or whitespace-only."""
    return posts.filter((strip("title") != "") | (strip("selftext") != ""))


def drop_incomplete_records(records: DataFrame) -> DataFrame:
    """Drop archive records missing a body or an id. Whitespace-only bodies are kept."""
    return records.filter("body <> '' AND id <> ''")


def parse_archive(records: DataFrame) -> DataFrame:
    """Parse raw archive records into the post schema, preserving any extra columns."""
    return (
        records.withColumns(
            {
                "score": parse_count("score"),
                "comms_num": parse_count("comms_num"),
                "created_utc": parse_time("timestamp_text"),
            }
        )
        .withColumnRenamed("body", "selftext")
        .drop("timestamp_text")
    )


def normalize_archive(records: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the first complete record per id, by the `order` columns, as a typed post."""
    deduplicated = first_per_key(
        drop_incomplete_records(records), "id", ", ".join(order)
    )
    return parse_archive(deduplicated).select(*POST_COLUMNS, *order)


def combine_sources(
    polls: DataFrame,
    records: DataFrame,
    prune_columns: Callable[[DataFrame], DataFrame] = lambda versions: versions,
) -> DataFrame:
    """Merge the feed and archive into one post per id, with its `source`.

    The feed takes precedence over the archive. One shuffle deduplicates within and across sources.
    `prune_columns` can drop text columns before the shuffle, but must not filter rows, as that
    would change which version is selected.
    """
    versions = prune_columns(_union_sources(polls, records))
    return first_per_key(versions, "id", "source DESC, place").drop("place")


def combine_with_overlap(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Return the same posts as `combine_sources`, with `in_both` flagging ids in both sources."""
    return (
        _union_sources(polls, records)
        .groupBy("id")
        .agg(
            expr("min_by(struct(*), struct(source <> 'feed', place)) AS post"),
            expr("min(source) <> max(source) AS in_both"),
        )
        .select("post.*", "in_both")
        .drop("place")
    )


def filter_unseen_posts(posts: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop the posts whose `id` occurs in `seen`."""
    return posts.join(seen.select("id").distinct(), "id", "left_anti")


def next_unseen_posts(
    posts: DataFrame, seen: DataFrame, order: Sequence[str] = ("seq",), limit: int = 100
) -> DataFrame:
    """Return the first `limit` unseen posts, with their `position`."""
    return top_n_per_group(
        filter_unseen_posts(posts, seen), (), [asc(c) for c in order], limit
    )


def newest_posts(
    posts: DataFrame, limit: int = 100, within: Sequence[str] = ()
) -> DataFrame:
    """Return the `limit` newest posts, overall or per group, with their `position`."""
    return top_n_per_group(posts, within, _newest_first(), limit)


def search_posts(posts: DataFrame, keyword: str | None, limit: int = 100) -> DataFrame:
    """Return the `limit` newest posts that contain `keyword`, with their `position`."""
    return newest_posts(filter_keyword(posts, keyword), limit)


def search_sources(
    polls: DataFrame, records: DataFrame, keyword: str | None, limit: int = 100
) -> DataFrame:
    """Search the posts from `combine_sources` without shuffling or returning their bodies."""

    def flag_matches(versions: DataFrame) -> DataFrame:
        return versions.withColumn("matches", contains_keyword(keyword)).drop(
            "selftext"
        )

    matching = (
        combine_sources(polls, records, flag_matches).filter("matches").drop("matches")
    )
    return newest_posts(matching, limit)


def _union_sources(polls: DataFrame, records: DataFrame) -> DataFrame:
    feed = normalize_feed(polls).selectExpr(
        *POST_COLUMNS, "'feed' AS source", "fetch_id AS place"
    )
    archive = parse_archive(drop_incomplete_records(records))
    return feed.union(archive.selectExpr(*POST_COLUMNS, "'archive'", "seq"))


def _newest_first() -> list[Column]:
    # Spark sorts NaN above every number. It is not a valid timestamp, so treat it as null.
    return [expr("nanvl(created_utc, NULL)").desc_nulls_last(), asc("id")]
