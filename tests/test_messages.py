"""Test payload round trips and recovery of valid data from malformed payloads.

All payloads are synthetic, and the malformed ones are intentional.
"""

import json
import math

from hypothesis import given
from hypothesis import strategies as st

from crowdtone.operators.merging import (
    merge_latest,
    merge_sum,
    compute_snapshot_increments,
)
from crowdtone.operators.messages import (
    decode_aggregates,
    decode_posts,
    encode_aggregates,
    encode_posts,
    validate_posts,
)
from crowdtone.operators.totals import add_totals
from crowdtone.schemas import POST_SCHEMA, POST_COLUMNS, TOTALS_SCHEMA
from tests.comparison import collect_sorted_tuples
from tests.samples import aggregate, make_df

TEXT = st.none() | st.text()
COUNT = st.none() | st.integers(-(2**31), 2**31 - 1)
FINITE_FLOAT = st.floats(allow_nan=False, allow_infinity=False)


def make_payload_df(spark, payloads):
    return make_df(spark, "payload binary", [(payload,) for payload in payloads])


@given(
    st.lists(
        st.tuples(TEXT, TEXT, COUNT, TEXT, COUNT, st.none() | FINITE_FLOAT, TEXT),
        min_size=40,
    )
)
def test_posts_round_trip(spark, posts):
    rows = decode_posts(encode_posts(make_df(spark, POST_SCHEMA, posts))).collect()
    assert [row[1:] for row in rows] == posts
    assert [json.loads(row.payload) for row in rows] == [
        dict(zip(POST_COLUMNS, p)) for p in posts
    ]


@given(
    st.lists(
        st.tuples(st.text(), st.integers(0, 2**63 - 1), *[FINITE_FLOAT] * 3),
        min_size=40,
    )
)
def test_totals_round_trip(spark, totals):
    totals = [*totals, ('a "b": \\ c.d 🚀', 1, 0.0, 1e-300, 0.1)]
    assert (
        decode_aggregates(
            encode_aggregates(make_df(spark, TOTALS_SCHEMA, totals))
        ).collect()
        == totals
    )


def test_non_finite_timestamps_are_encoded_as_null(spark):
    posts = make_df(
        spark, POST_SCHEMA, [{"created_utc": math.nan}, {"created_utc": -math.inf}]
    )
    assert [json.loads(p)["created_utc"] for (p,) in encode_posts(posts).collect()] == [
        None,
        None,
    ]


def test_aggregate_message_format(spark):
    (payload,) = encode_aggregates(
        make_df(spark, TOTALS_SCHEMA, [("Altura", 3, 0, 1, 2)])
    ).first()
    sums = {"negative": 0.0, "neutral": 1.0, "positive": 2.0}
    assert json.loads(payload) == {
        "Altura": {"Comment numbers": 3, "Sentiment counts": sums}
    }


def test_malformed_or_non_object_payloads_decode_to_nulls(spark):
    invalid_payloads = [
        b" ",
        b"null",
        b'"text"',
        b'[{"id": "a"}]',
        b'{"id": "a", "score": 1',
        b'{"id": "a"} trailing',
        b'{"id": "a"}{"id": "b"}',
        b'{"id": "a"}, {"id": "b"}',
        b'{"id": "a"}]',
        b'{"id": "a",}',
        b"{'id': 'a'}",
        b'{"id": "a", "created_utc": NaN}',
        b'{"id": "a", "score": 01}',
        b'{"id": "a", "title": "raw\nbreak"}',
        b'{"id": "a", "other": "\\q"}',
        b'{"id": "a", "title": "\xff"}',
    ]
    rows = (
        validate_posts(make_payload_df(spark, invalid_payloads))
        .drop("payload")
        .collect()
    )
    assert rows == [(*[None] * 7, "not_an_object")] * len(invalid_payloads)


def test_type_mismatch_nulls_only_affected_column(spark):
    cases = {
        b' {"id": "a", "created_utc": 5, "flair": {"score": 3}}\n': (
            "a",
            None,
            None,
            5.0,
            None,
        ),
        b'{"score": "17", "comms_num": 2.5, "id": "a"}': (
            "a",
            None,
            None,
            None,
            "bad_score",
        ),
        b'{"score": 2147483648, "id": "a", "comms_num": 1}': (
            "a",
            None,
            1,
            None,
            "bad_score",
        ),
        b'{"score": 1, "comms_num": [1], "id": "a"}': (
            "a",
            1,
            None,
            None,
            "bad_comms_num",
        ),
        b'{"comms_num": 3.0, "id": "a"}': ("a", None, None, None, "bad_comms_num"),
        b'{"created_utc": "NaN", "id": 17}': ("17", None, None, None, "bad_time"),
        b'{"created_utc": "", "id": true}': ("true", None, None, None, "bad_time"),
        b'{"ID": "a", "score": 4}': (None, 4, None, None, "no_id"),
        b"": (None, None, None, None, "empty"),
        None: (None, None, None, None, "empty"),
    }
    validated = validate_posts(make_payload_df(spark, cases))
    rows = validated.select(
        "id", "score", "comms_num", "created_utc", "reason"
    ).collect()
    assert rows == list(cases.values())


def test_invalid_entries_do_not_affect_valid_entries(spark):
    def make_entry(count, sums):
        return {"Comment numbers": count, "Sentiment counts": sums}

    entries = {
        "first": make_entry(1, {"positive": 2, "neutral": None, "mixed": "ignored"}),
        "number": 5,
        "null": None,
        "list": [make_entry(1, {})],
        "quoted": json.dumps(make_entry(1, {})),
        "no count": {"Sentiment counts": {}},
        "no sums": {"Comment numbers": 1},
        **{
            f"count {bad}": make_entry(bad, {})
            for bad in ["3", 3.0, 1e20, True, None, 2**63]
        },
        **{f"sums {bad}": make_entry(1, bad) for bad in [None, [], "", 0]},
        **{
            f"sum {bad}": make_entry(1, {"negative": bad})
            for bad in ["1", "NaN", False, [1], {}]
        },
        " last ": make_entry(-(2**63), {}),
    }
    rows = decode_aggregates(
        make_payload_df(spark, [json.dumps(entries).encode()])
    ).collect()
    assert rows == [("first", 1, 0, 0, 2), (" last ", -(2**63), 0, 0, 0)]


def test_duplicate_keys_use_last_entry(spark):
    format_entry = '{{"Comment numbers": {}, "Sentiment counts": {{}}}}'.format
    payload = f'{{"a": {format_entry(1)}, "b": {format_entry(2)}, "\\u0061": {format_entry(3)}, "b": null}}'
    assert decode_aggregates(make_payload_df(spark, [payload.encode()])).collect() == [
        ("a", 3, 0, 0, 0)
    ]


def test_running_totals_are_merged_without_double_counting(spark):
    messages = [
        aggregate(1, "a", 0, {"Altura": (2, 0, 0, 2)}),
        aggregate(2, "a", 1, {"Altura": (2, 0, 0, 2), "Galena": (1, 1, 0, 0)}),
        aggregate(3, "a", 9000, {"Altura": (3, 0, 1, 2)}),
        aggregate(4, "b", 0, {"Altura": (1, 1, 0, 0)}),
        aggregate(5, "a", 0, {"Altura": (2, 0, 0, 2.5)}),
    ]
    entries = decode_aggregates(make_df(spark, "aggregate_messages", messages))
    expected = [("Altura", 4, 1, 1, 2), ("Galena", 1, 1, 0, 0)]
    assert collect_sorted_tuples(merge_latest(entries).drop("producers")) == expected
    assert (
        collect_sorted_tuples(add_totals(compute_snapshot_increments(entries)))
        == expected
    )
    assert collect_sorted_tuples(merge_sum(entries))[0] == ("Altura", 10, 1, 1, 8.5, 5)


def test_rejects_payload_with_injected_end_marker(spark):
    payloads = make_payload_df(
        spark, [b'{"id":"a"},{"end_of_payload_7f3a9c":1}]} junk']
    )
    assert collect_sorted_tuples(validate_posts(payloads), "id", "reason") == [
        (None, "not_an_object")
    ]


def test_duplicate_keys_use_last_entry_in_large_payload(spark):
    format_entry = '"n{}":{{"Comment numbers":{},"Sentiment counts":{{}}}}'.format
    entries = (format_entry(n % 99_000, n) for n in range(100_000))
    decoded = decode_aggregates(
        make_payload_df(spark, [f"{{{','.join(entries)}}}".encode()])
    )
    assert decoded.selectExpr("count(*)", "min(mentions)").first() == (99_000, 1_000)
