"""Schemas for the input tables and the records exchanged between jobs."""

from crowdtone.settings import TONES

POST_COLUMNS = ("id", "title", "score", "url", "comms_num", "created_utc", "selftext")
POST_SCHEMA = (
    "id string, title string, score int, url string, comms_num int, created_utc double, "
    "selftext string"
)

TOTAL_COLUMNS = ("mentions", *TONES)
TOTALS_SCHEMA = (
    "entity string, mentions bigint, negative double, neutral double, positive double"
)

SPANS_TYPE = "array<struct<text:string,label:string,start:int>>"

# Common message schema for Kafka and file-based topics.
MESSAGE_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, sent_at timestamp, producer_id string, "
    "batch_id bigint, payload binary"
)
# Deduplication key: rows in a topic with the same key are deliveries of the same message.
MESSAGE_KEY = ("partition_no", "offset_no", "producer_id", "batch_id")
MESSAGE_ORDER = ("sent_at", "partition_no", "offset_no")

TABLE_SCHEMAS = {
    "feed_polls": (
        "fetch_id bigint, fetched_at timestamp, community string, id string, title string, "
        "selftext string, url string, score int, num_comments int, created_utc double"
    ),
    "post_messages": (
        "offset_no bigint, topic string, partition_no int, sent_at timestamp, payload binary"
    ),
    "aggregate_messages": (
        "offset_no bigint, sent_at timestamp, producer_id string, batch_id bigint, payload binary"
    ),
    "archive_posts": (
        "seq bigint, title string, score string, id string, url string, comms_num string, "
        "body string, timestamp_text string"
    ),
    "archive_files": "file_id bigint, file_name string, csv_text string",
    "ingested_ids": "id string, ingested_at timestamp",
    "tagged_posts": (
        "post_no bigint, tagged_at timestamp, title string, selftext string, score int, "
        "comms_num int, created_utc double, entities array<struct<text:string,label:string>>, "
        "tone string, logits array<double>"
    ),
    "entity_names": "entity_name string, label string",
    "company_aliases": "company_alias string, company string",
    "tone_lexicon": "word string, polarity string",
    "daily_prices": "price_no bigint, company string, trade_day date, close_price double",
}
