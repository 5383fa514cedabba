"""Fuzz the decoders against Python's JSON parser using randomly corrupted synthetic payloads."""

import json
import random

from crowdtone.operators.messages import decode_aggregates, decode_posts
from crowdtone.settings import TONES
from tests.comparison import collect_sorted_tuples
from tests.samples import make_df

NUM_CASES = 20_000

POST_PAYLOAD = rb'{"title": "\"b\": \u00e9", "score": -12, "x": [{"id": 1}], "created_utc": 1.5, "id":"p"}'
TOTALS_PAYLOAD = (
    rb'{"A \"b\"": {"Comment numbers": 3, "Sentiment counts": {"negative": 1.5, "positive": 2}},'
    rb' "B": {"x": "y", "Sentiment counts": {"neutral": null}, "Comment numbers": 10}}'
)
CORRUPTION_BYTES = [
    b"",
    *(bytes([byte]) for byte in b"\"\\{}[],: \n\0\xff0-.'/"),
    b"null",
    b"NaN",
    b"{}",
]


def corrupt_payload(payload, seed):
    rng = random.Random(seed)
    for _ in range(rng.randint(1, 3)):
        offset = rng.randint(0, len(payload))
        suffix = payload[offset + rng.choice([0, 0, 1, 1, 3, 9]) :]
        payload = payload[:offset] + rng.choice(CORRUPTION_BYTES) + suffix
    return payload


def parse_strict_json_object(payload):
    try:
        value = json.loads(payload.decode(), parse_constant=int)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def typed_value_or_none(value, *types):
    return value if type(value) in types else None


def make_corrupted_payloads(spark, valid_payload):
    payloads = [corrupt_payload(valid_payload, seed) for seed in range(NUM_CASES)]
    return payloads, make_df(
        spark, "number int, payload binary", list(enumerate(payloads))
    )


def test_decode_posts_matches_python_json(spark):
    payloads, messages = make_corrupted_payloads(spark, POST_PAYLOAD)
    for row in decode_posts(messages).collect():
        post = parse_strict_json_object(payloads[row.number])
        assert row.score == typed_value_or_none(post.get("score"), int), row
        assert row.created_utc == typed_value_or_none(
            post.get("created_utc"), int, float
        ), row
        for field in ("id", "title"):
            value = post.get(field)
            assert row[field] == value or json.loads(row[field]) == value, row


def test_decode_aggregates_matches_python_json(spark):
    payloads, messages = make_corrupted_payloads(spark, TOTALS_PAYLOAD)
    expected = []
    for index, payload in enumerate(payloads):
        for entity, entry in parse_strict_json_object(payload).items():
            fields = typed_value_or_none(entry, dict) or {}
            count, sums = fields.get("Comment numbers"), fields.get("Sentiment counts")
            if type(count) is int and type(sums) is dict:
                values = [0 if sums.get(tone) is None else sums[tone] for tone in TONES]
                if all(type(value) in (int, float) for value in values):
                    expected.append((index, entity, count, *values))
    mismatches = set(collect_sorted_tuples(decode_aggregates(messages))) ^ set(expected)
    assert len(expected) > NUM_CASES / 10
    assert not [(row, payloads[row[0]]) for row in sorted(mismatches)]
