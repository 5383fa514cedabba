"""Test name matching and lexicon scoring against pure Python, on the broadcast and join paths."""

import sys
import unicodedata

import pytest
import regex
from hypothesis import example, given
from hypothesis import strategies as st

from crowdtone.operators.lookups import MAX_BROADCAST_ROWS, collect_small_lookup
from crowdtone.operators.names import build_name_matcher
from crowdtone.operators.tone import build_lexicon_classifier
from tests.comparison import collect_sorted_tuples
from tests.samples import LEXICON, NAMES, make_df

WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_ROWS, 0], ids=["broadcast", "join"]
)


def make_text_strategy(fragments, **size_kwargs):
    return st.lists(st.sampled_from(fragments), **size_kwargs).map("".join)


def brute_force_spans(text, names):
    alternatives = "|".join(map(regex.escape, sorted(names, key=len, reverse=True)))
    pattern = rf"(?<![\p{{L}}\p{{N}}_])(?:{alternatives})(?![\p{{L}}\p{{N}}_])"
    return [
        (match[0], "ORG", match.start() + 1) for match in regex.finditer(pattern, text)
    ]


def brute_force_balance(text, window):
    polarities = [
        LEXICON.get(word.lower())
        for word in regex.findall(r"[\p{L}\p{N}_]+", text)[:window]
    ]
    return polarities.count("positive") - polarities.count("negative")


@WITH_AND_WITHOUT_BROADCAST
@given(
    names=st.sets(
        make_text_strategy("ab .+𝐀🚀", min_size=1, max_size=4), min_size=12, max_size=30
    ),
    texts=st.lists(
        make_text_strategy("aabb  .+_²𝐀🚀\n\0\u0301", max_size=30),
        min_size=60,
        max_size=80,
    ),
)
@example(
    names=set(NAMES),
    texts=[
        "Altura Motors & Sons",
        "Altura Motors, Ltd.x Altura One",
        "x(Kestrel) Galena+(Kestrel) Galena+1",
        "𝐀Altura 🚀Altura Alturaé _Altura altura",
        "filler " * 6000 + "Børéal",
    ],
)
def test_name_matcher_uses_leftmost_longest_match(spark, limit, names, texts):
    match_names = build_name_matcher(
        make_df(spark, "entity_names", [(name, "ORG") for name in names]), limit
    )
    posts = make_df(spark, "number int, text string", list(enumerate([*texts, None])))
    expected = [brute_force_spans(text, names) for text in [*texts, ""]]
    assert collect_sorted_tuples(match_names(posts), "number", "entities") == list(
        enumerate(expected)
    )


@WITH_AND_WITHOUT_BROADCAST
@given(
    window=st.sampled_from([None, 3, 512]),
    texts=st.lists(
        make_text_strategy(
            [*LEXICON, "SURGES", "CAFÉ", *"    ,_²𝐀🚀\n\xa0"], max_size=20
        ),
        min_size=60,
        max_size=80,
    ),
)
@example(
    window=512, texts=["... " + "w " * 511 + "surges plunges plunges", "surges " * 600]
)
@example(window=None, texts=["plunges " * 5000])
def test_lexicon_balance_matches_brute_force(spark, limit, window, texts):
    lexicon = make_df(spark, "tone_lexicon", list(LEXICON.items()))
    classify = build_lexicon_classifier(lexicon, window, limit)
    rows = classify(
        make_df(spark, "text string", [(text,) for text in [*texts, None]])
    ).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        balance = brute_force_balance(row.text or "", window)
        label = "positive" if balance > 0 else "negative" if balance < 0 else "neutral"
        assert (row.balance, row.label) == (balance, label)
        assert row.p_negative + row.p_neutral + row.p_positive == pytest.approx(1)
        assert row[f"p_{label}"] == max(row.p_negative, row.p_neutral, row.p_positive)


@WITH_AND_WITHOUT_BROADCAST
def test_unicode_handling_is_consistent_for_broadcast_and_join(spark, limit):
    lexicon = make_df(
        spark, "tone_lexicon", [("κέρδος", "positive"), ("gain", "positive")]
    )
    match_names = build_name_matcher(
        make_df(spark, "entity_names", [("Altura", "ORG")]), limit
    )
    texts = ["κέρδος", "ΚΈΡΔΟΣ", "GAİN", "GAIN Altura", "Altura\U00031350"]
    posts = make_df(spark, "number int, text string", list(enumerate(texts)))
    scored = match_names(
        build_lexicon_classifier(lexicon, max_broadcast_rows=limit)(posts)
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            scored.selectExpr("number", "balance", "size(entities)")
        )
    ]
    assert actual == [(1, 0), (1, 0), (0, 0), (1, 1), (0, 0)]


def test_isalnum_matches_unicode_letter_and_number_categories():
    for character in map(chr, range(sys.maxunicode + 1)):
        assert character.isalnum() == (unicodedata.category(character)[0] in "LN")


def test_oversized_lookups_are_not_collected(spark):
    small_lookup = make_df(
        spark, "tone_lexicon", [("a", "positive"), ("b", "negative")]
    )
    assert collect_small_lookup(small_lookup, "word", "polarity", 2) == {
        "a": "positive",
        "b": "negative",
    }
    assert collect_small_lookup(small_lookup, "word", "polarity", 1) is None
    long_key_lookup = make_df(spark, "tone_lexicon", [("a" * 1000, "positive")])
    assert collect_small_lookup(long_key_lookup, "word", "polarity") is None
