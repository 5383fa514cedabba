"""JSON serialization and parsing for post and aggregate message payloads."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    struct,
    to_json,
    transform,
    when,
)

from crowdtone.schemas import POST_SCHEMA
from crowdtone.settings import TONES

# Post message fields, in serialization order.
POST_FIELDS = ("title", "score", "id", "url", "comms_num", "created_utc", "selftext")

# Fields of an aggregate message entry. Despite its name, "Comment numbers" counts mentions.
MENTIONS_FIELD = "Comment numbers"
SENTIMENT_SUMS_FIELD = "Sentiment counts"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}

# Sentinel appended after a payload. Its value is random per run, so producers cannot forge it.
_SENTINEL_KEY = "end_of_payload_7f3a9c"
_SENTINEL_VALUE = secrets.token_hex(12)

# Skips field names. Group 1 ends with a string value's opening quote; group 2 is the rest of the value.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+")({_STRING_TAIL_PATTERN})'
)


def serialize_post() -> Column:
    """Serialize the seven post columns as a UTF-8 JSON object, with explicit nulls.

    JSON does not support NaN or infinity, so a non-finite `created_utc` is written as null.
    """
    created_utc = expr(
        "if(abs(created_utc) < double('inf'), created_utc, NULL) AS created_utc"
    )
    fields = [created_utc if field == "created_utc" else field for field in POST_FIELDS]
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def serialize_aggregate() -> Column:
    """Serialize a row of totals as a UTF-8 JSON object with the entity as its only key."""
    sums = f"struct({', '.join(TONES)})"
    entry = (
        f"struct(mentions AS `{MENTIONS_FIELD}`, {sums} AS `{SENTIMENT_SUMS_FIELD}`)"
    )
    return expr(f"binary(to_json(map(entity, {entry})))")


def parse_post(payload_col: str = "payload") -> Column:
    """Parse the seven post fields; null unless the payload is a single well-formed JSON object.

    A field with the wrong type becomes null without affecting the others.
    """

    def extract_valid_post(parsed: Column) -> Column:
        # A corrupt record may be a type mismatch or malformed JSON. Only these rows need reparsing.
        is_well_formed = when(
            isnull(parsed["_flawed"]), _ends_with_sentinel(parsed)
        ).otherwise(isnotnull(parse_json_fields(payload_col)))
        return when(is_well_formed, get(parsed["items"], 0).dropFields(_SENTINEL_KEY))

    return _parse_with_sentinel(
        payload_col,
        f"struct<{POST_SCHEMA}, {_SENTINEL_KEY} string>",
        extract_valid_post,
    )


def parse_json_fields(payload_col: str = "payload") -> Column:
    """Parse the payload into a string map; null unless it is a single well-formed JSON object.

    Like the JSON object, the map may contain duplicate keys.
    """
    return _parse_with_sentinel(
        payload_col,
        "map<string,string>",
        lambda parsed: when(
            isnull(parsed["_flawed"]) & _ends_with_sentinel(parsed),
            get(parsed["items"], 0),
        ),
    )


def parse_aggregate_entry(entry_col: str) -> Column:
    """Parse an aggregate message entry. `_flawed` is non-null if a field has the wrong type."""
    sum_fields = ", ".join(f"{tone} double" for tone in TONES)
    schema = f"`{MENTIONS_FIELD}` bigint, `{SENTIMENT_SUMS_FIELD}` struct<{sum_fields}>, _flawed string"
    return from_json(entry_col, schema, _JSON_OPTIONS)


def prefix_string_values(payload_col: str = "payload") -> Column:
    """Prefix each string value with `s` so it cannot be mistaken for an object when read as text.

    Payloads without backslashes are unchanged, as a string needs escapes to encode a non-empty object.
    """
    prefixed = rf"regexp_replace(try_validate_utf8({payload_col}), r'{_STRING_VALUE_PATTERN}', '$1s$2')"
    return expr(
        f"if(contains({payload_col}, binary(chr(92))), binary({prefixed}), {payload_col})"
    )


def _parse_with_sentinel(
    payload_col: str, item_type: str, extract: Callable[[Column], Column]
) -> Column:
    # Spark ignores trailing content after the first JSON value. Wrap the payload in an array with
    # a trailing sentinel, which the parser only reaches if everything before it is well-formed.
    sentinel = f'{{"{_SENTINEL_KEY}":"{_SENTINEL_VALUE}"}}'
    wrapped_json = (
        f"""'{{"items":[' || try_validate_utf8({payload_col}) || ',{sentinel}]}}'"""
    )
    parsed = from_json(
        expr(wrapped_json), f"items array<{item_type}>, _flawed string", _JSON_OPTIONS
    )
    return get(transform(array(parsed), extract), 0)


def _ends_with_sentinel(parsed: Column) -> Column:
    return get(parsed["items"], 1)[_SENTINEL_KEY].eqNullSafe(_SENTINEL_VALUE)
