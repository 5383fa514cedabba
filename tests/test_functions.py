"""Unit tests for the weighting, advice, text and archive parsing column functions."""

import math
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import struct

from crowdtone import AdviceRule, Weighting
from crowdtone.functions.advice import advice, is_reported
from crowdtone.functions.archive_values import parse_count, parse_time
from crowdtone.functions.text import WHITESPACE, combined_text, distinct_orgs
from crowdtone.functions.times import epoch_to_utc_date
from crowdtone.functions.tone import normalize_tone_strict
from crowdtone.functions.weights import post_weight
from crowdtone.operators.tone import tone_from_logits
from tests.samples import NOW, WEIGHTING, make_df

WEIGHT_INPUT_SCHEMA = "score int, comms_num int, created_utc double"
TOTALS_SCHEMA = "mentions bigint, negative double, neutral double, positive double"


def evaluate(spark, schema, rows, column):
    return [value for (value,) in make_df(spark, schema, rows).select(column).collect()]


def test_weight_depends_on_score_comments_and_age(spark):
    cases = {
        (0, 0, NOW): 1.0,
        (250, 50, NOW): 2.25,
        (500, 100, NOW): 4.0,
        (9000, 900, NOW): 4.0,
        (None, None, NOW): 1.0,
        (500, 100, NOW - 604800): 2.0,
        (0, 0, NOW - 2 * 604800): 0.25,
        (0, 0, NOW + 3600): 1.0,
        (500, 100, None): 0.0,
        (500, 100, math.nan): 0.0,
        (-250, 0, NOW): 0.5,
        (-500, 0, NOW): 0.0,
        (-1000, 0, NOW): -1.0,
    }
    assert evaluate(
        spark, WEIGHT_INPUT_SCHEMA, list(cases), post_weight(WEIGHTING)
    ) == list(cases.values())


def test_weight_uses_custom_caps_and_half_life(spark):
    weighting = Weighting(NOW, score_cap=10, comment_cap=4, half_life=60)
    assert evaluate(
        spark, WEIGHT_INPUT_SCHEMA, [(5, 9, NOW - 120)], post_weight(weighting)
    ) == [0.75]


def test_weight_uses_current_time_by_default(spark):
    (weight,) = evaluate(
        spark,
        WEIGHT_INPUT_SCHEMA,
        [(0, 0, time.time() - 604800)],
        post_weight(Weighting()),
    )
    assert weight == pytest.approx(0.5, rel=1e-3)


def test_advice_boundary_cases(spark):
    cases = {
        (9, 0, 0, 5): ("Insufficient", False),
        (10, 0, 0, 0): ("Insufficient", False),
        (10, -1, 0, 1): ("Insufficient", True),
        (10, 0, 0, 5): ("Buy", True),
        (10, 0, 17, 3): ("Hold", True),
        (10, 1, 15, 4): ("Buy", True),
        (10, 4, 15, 1): ("Sell", True),
        (10, 0, 0, -2): ("Buy", True),
    }
    result_col = struct(advice(AdviceRule()), is_reported(AdviceRule()))
    assert evaluate(spark, TOTALS_SCHEMA, list(cases), result_col) == list(
        cases.values()
    )


def test_advice_uses_custom_rule(spark):
    rows = [(2, 0, 99, 1), (1, 0, 0, 1)]
    rule = AdviceRule(threshold=1e-05, min_mentions=2)
    assert evaluate(spark, TOTALS_SCHEMA, rows, advice(rule)) == ["Buy", "Insufficient"]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        Weighting(half_life=0)
    with pytest.raises(ValueError):
        AdviceRule(threshold=-0.1)


def test_combined_text_matches_python_strip(spark):
    rows = [
        (None, None),
        ("a", None),
        (None, "b"),
        (" a ", " b "),
        ("\u200ba", "b\ufeff"),
    ]
    rows.append((WHITESPACE + "a", "b" + WHITESPACE))
    expected = [f"{title or ''} {body or ''}".strip() for title, body in rows]
    assert (
        evaluate(spark, "title string, selftext string", rows, combined_text())
        == expected
    )


def test_distinct_orgs_are_stripped_and_in_code_point_order(spark):
    names = ["🚀", "Ａ", " b\x1f", "b", "B", "", " ", None]
    spans = [{"text": name, "label": "ORG"} for name in names]
    spans += [None, {"text": "x", "label": "GPE"}]
    rows = [{"entities": spans}, {"entities": None}]
    assert evaluate(spark, "tagged_posts", rows, distinct_orgs()) == [
        ["B", "b", "Ａ", "🚀"],
        [],
    ]


def test_parses_archive_counts(spark):
    valid = {" 42 ": 42, "+7": 7, "-2147483648": -(2**31), "000000000000012": 12}
    invalid = [None, "", "3.0", "1,204", "1.2k", "2147483648", "\t4", "4\n", "٣", "- 1"]
    rows = [(text,) for text in [*valid, *invalid]]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate(spark, "text string", rows, parse_count("text")) == expected


def test_parses_archive_timestamps(spark):
    valid = {"2024-01-31 00:00:00": NOW, "1706659200": NOW, "1706659200.25": NOW + 0.25}
    invalid = [
        "",
        "2023-11-31 10:15:00",
        "2024-01-31",
        "2024-01-31 24:00:00",
        "1e9",
        "-5",
        "5.",
    ]
    rows = [(text,) for text in [*valid, *invalid]]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate(spark, "text string", rows, parse_time("text")) == expected


def test_date_boundary_is_utc_midnight(spark):
    dates = evaluate(
        spark, "t double", [(NOW - 1e-6,), (NOW,), (-0.5,)], epoch_to_utc_date("t")
    )
    assert list(map(str, dates)) == ["2024-01-30", "2024-01-31", "1969-12-31"]


def test_softmax_is_numerically_stable_and_ties_use_first_label(spark):
    valid = [[1, 2, 3], [1001, 1002, 1003], [5, 5, 5], [0, 2, 2]]
    invalid = [
        None,
        [],
        [1, 2],
        [1, 2, 3, 4],
        [1, None, 2],
        [math.nan, 0, 0],
        [0, -math.inf, 0],
    ]
    posts = make_df(
        spark, "logits array<double>", [(logits,) for logits in valid + invalid]
    )
    rows = tone_from_logits(posts).drop("logits").collect()
    assert [row.label for row in rows[:4]] == [
        "positive",
        "positive",
        "negative",
        "neutral",
    ]
    assert rows[0] == rows[1]
    assert sum(rows[1][:3]) == pytest.approx(1)
    assert set(rows[4:]) == {(None,) * 4}


@pytest.mark.parametrize("tone", ["LABEL_1", None])
def test_strict_normalization_raises_on_unknown_tone(spark, tone):
    with pytest.raises(PySparkException, match="unknown tone"):
        evaluate(
            spark, "tone string", [("POSITIVE",), (tone,)], normalize_tone_strict()
        )
