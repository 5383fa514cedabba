"""DuckDB SQL equivalents of the queries in `posts`."""

from crowdtone.plans.inputs_sql import (
    ALL_POSTS,
    ARCHIVE_POSTS,
    FIRST_POLLS,
    JOINED_TEXT,
    LATEST_POLLS,
    POST,
)

_NEWEST_FIRST = "if(isnan(created_utc), NULL, created_utc) DESC NULLS LAST, id"

NORMALIZE_ARCHIVE = ARCHIVE_POSTS

DEDUP_FEED_POSTS = f"SELECT {POST}, community, fetch_id FROM ({FIRST_POLLS})"

COMBINE_POST_SOURCES = ALL_POSTS

NEWEST_POSTS = f"""
    SELECT id, lower(community) AS community,
           row_number() OVER (PARTITION BY lower(community) ORDER BY {_NEWEST_FIRST})::INTEGER
               AS position,
           title, created_utc
    FROM ({FIRST_POLLS}) WHERE community IS NOT NULL QUALIFY position <= 100"""

SEARCH_POSTS = f"""
    SELECT id, row_number() OVER (ORDER BY {_NEWEST_FIRST})::INTEGER AS position,
           source, title, created_utc
    FROM ({ALL_POSTS}) WHERE contains(lower({JOINED_TEXT}), 'earnings') QUALIFY position <= 100"""

NEXT_UNSEEN_POSTS = f"""
    SELECT *, row_number() OVER (ORDER BY seq)::INTEGER AS position
    FROM ({ARCHIVE_POSTS}) ANTI JOIN ingested_ids USING (id) QUALIFY position <= 100"""

ARCHIVE_RESUME_JOB = f"""
    SELECT *, row_number() OVER (ORDER BY seq) AS sent_no, ceil(sent_no / 100)::BIGINT AS round_no
    FROM ({ARCHIVE_POSTS}) ANTI JOIN ingested_ids USING (id)"""

CURRENT_POSTS_UPSERT = f"""
    SELECT {POST}, community, fetch_id, polls
    FROM ({LATEST_POLLS})
    JOIN (SELECT id, count(DISTINCT fetch_id) AS polls FROM feed_polls GROUP BY id) USING (id)"""
