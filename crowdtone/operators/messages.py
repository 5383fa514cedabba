"""Encode and decode message payloads for posts and totals. Malformed payloads never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, isnotnull, isnull, when

from crowdtone.functions.payloads import (
    MENTIONS_FIELD,
    SENTIMENT_SUMS_FIELD,
    serialize_aggregate,
    parse_aggregate_entry,
    parse_json_fields,
    parse_post,
    serialize_post,
    prefix_string_values,
)
from crowdtone.operators.hot_keys import deduplicate_by_keys
from crowdtone.schemas import MESSAGE_KEY
from crowdtone.settings import TONES


def get_message_key_columns(messages: DataFrame) -> Sequence[str]:
    """Return the available message key columns; not every log records all of them."""
    return [column for column in MESSAGE_KEY if column in messages.columns]


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a topic's messages."""
    return deduplicate_by_keys(messages, get_message_key_columns(messages))


def encode_posts(posts: DataFrame) -> DataFrame:
    """Serialize each post to a `payload`."""
    return posts.select(serialize_post().alias("payload"))


def encode_aggregates(totals: DataFrame) -> DataFrame:
    """Serialize each entity's totals to a `payload`."""
    return totals.select(serialize_aggregate().alias("payload"))


def decode_posts(messages: DataFrame) -> DataFrame:
    """Add the seven post columns. A malformed payload nulls all; a type mismatch nulls only one."""
    return messages.select("*", _expand_struct(parse_post()))


def validate_posts(messages: DataFrame) -> DataFrame:
    """Add the post columns and a validation failure `reason`, null if decoding loses no data."""
    raw_fields = parse_json_fields()
    reason = (
        when(expr("coalesce(length(payload), 0) = 0"), "empty")
        .when(isnull("id") & isnull(raw_fields), "not_an_object")
        .when(expr("coalesce(id, '') = ''"), "no_id")
    )
    error_codes = {
        "score": "bad_score",
        "comms_num": "bad_comms_num",
        "created_utc": "bad_time",
    }
    for field, error_code in error_codes.items():
        reason = reason.when(isnull(field) & isnotnull(raw_fields[field]), error_code)
    return decode_posts(messages).withColumn("reason", reason)


def decode_aggregates(messages: DataFrame) -> DataFrame:
    """Explode each `payload` into one row of totals per valid entry.

    A valid entry has an integer count and an object of sums; missing sums default to 0. Invalid
    entries are dropped without affecting the others. For duplicate keys, the last entry is kept.
    """
    passthrough_cols = [column for column in messages.columns if column != "payload"]
    count_col = f"`{MENTIONS_FIELD}`"
    sums_col = f"`{SENTIMENT_SUMS_FIELD}`"
    return (
        messages.withColumn("payload", prefix_string_values())
        .select(*passthrough_cols, parse_json_fields().alias("_entries"))
        .select(
            *passthrough_cols,
            _explode_deduplicated_entries("_entries").alias("entity", "_entry"),
        )
        .select(
            *passthrough_cols, "entity", _expand_struct(parse_aggregate_entry("_entry"))
        )
        .filter(
            f"_flawed IS NULL AND {count_col} IS NOT NULL AND {sums_col} IS NOT NULL"
        )
        .selectExpr(
            *passthrough_cols,
            "entity",
            f"{count_col} AS mentions",
            *(f"coalesce({sums_col}.{tone}, 0) AS {tone}" for tone in TONES),
        )
    )


def _expand_struct(parsed: Column) -> Column:
    # Expand the fields with a generator. With a plain projection, predicate pushdown would
    # duplicate the parsing expression in every filter on those fields.
    return inline(array(parsed))


def _explode_deduplicated_entries(map_col: str) -> Column:
    sorted_entries = f"""
        sort_array(transform(map_entries({map_col}), (entry, place) ->
            struct(entry.key AS name, place, entry)))
    """
    last_per_key = "filter(sorted, (own, place) -> NOT own.name <=> get(sorted, place + 1).name).entry"
    return expr(f"""
        inline(if(size(array_distinct(map_keys({map_col}))) = size({map_col}),
                  map_entries({map_col}),
                  transform(array({sorted_entries}), sorted -> {last_per_key})[0]))
    """)
