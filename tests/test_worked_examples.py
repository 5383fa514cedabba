"""Test named queries against hand-computed results, covering ties, nulls and thresholds.

Posts have weight 1 by default. A score of 500 doubles the weight, and each week of age halves it.
"""

import math
from datetime import date, timedelta

import pytest

from crowdtone.plans.catalog import QUERIES
from tests.comparison import collect_sorted_tuples
from tests.samples import (
    ALIASES,
    LEXICON,
    NAMES,
    NOW,
    aggregate,
    at,
    message,
    poll,
    tagged,
    write_tables,
)

DAY, WEEK = 86400, 604800


@pytest.fixture
def result(spark, tmp_path):
    """Run a query on the given tables and default lookup tables, rounding floats to nine places."""

    def run_query(query_name, *columns, **tables):
        lookup_tables = {
            "entity_names": NAMES,
            "tone_lexicon": LEXICON,
            "company_aliases": ALIASES,
        }
        data_dir = tmp_path / query_name
        data_dir.mkdir()
        write_tables(
            data_dir,
            {name: list(lookup.items()) for name, lookup in lookup_tables.items()}
            | tables,
        )
        rows = collect_sorted_tuples(
            QUERIES[query_name](spark, str(data_dir)), *columns
        )
        return [
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


def record(seq, post_id, body="text", created_utc=NOW):
    return {"seq": seq, "id": post_id, "body": body, "timestamp_text": str(created_utc)}


def january_date(day):
    return date(2023, 12, 31) + timedelta(day)


def test_advice_history_counts_post_from_creation_date(result):
    posts = [
        tagged(1, ["A"] * 9, created_utc=None),
        tagged(2, ["A"], "Positive", created_utc=NOW - 3 * DAY),
        tagged(3, ["A"] * 2, "Negative", created_utc=NOW - DAY),
        tagged(4, ["A"] * 50, "Positive", created_utc=NOW),
    ]
    columns = ("day", "mentions", "positive", "advice", "previous_advice")
    assert result("advice_history", *columns, tagged_posts=posts) == [
        (january_date(28), 10, round(2 ** (-1 / 7), 9), "Buy", None),
        (january_date(29), 10, round(2 ** (-2 / 7), 9), "Buy", "Buy"),
        (january_date(30), 12, round(2 ** (-3 / 7), 9), "Sell", "Buy"),
    ]


def test_parameter_sweep_recomputes_weights_and_advice(result):
    # The net tone is -0.96, 0.33 and 0.48 under the three half-lives.
    posts = [tagged(1, ["A"] * 8, "Positive", created_utc=NOW - WEEK)]
    posts.append(tagged(2, ["A"] * 2, "Negative"))
    counts_by_params = {
        row[:3]: row[3:] for row in result("advice_parameter_sweep", tagged_posts=posts)
    }
    assert len(counts_by_params) == 27
    assert (
        counts_by_params[7, 15, 10]
        == counts_by_params[7, 30, 5]
        == counts_by_params[14, 30, 10]
        == (1, 0, 0, 0, 0)
    )
    assert (counts_by_params[1, 5, 10], counts_by_params[7, 15, 50]) == (
        (0, 0, 1, 0, 1),
        (0, 0, 0, 1, 1),
    )


def test_excludes_highest_weight_post_and_breaks_ties_by_post_number(result):
    posts = [
        tagged(1, ["A"] * 5 + ["B"] * 9, "Positive", score=500),
        tagged(2, ["A"] * 10, "Negative"),
        tagged(3, ["C"] * 10, created_utc=None),
    ]
    assert result("advice_without_top_post", tagged_posts=posts) == [
        ("A", 2, "Hold", 1, 0.5, 10, "Sell", True),
        ("C", 1, "Insufficient", 3, None, 0, "Insufficient", False),
    ]


def test_top_posts_include_zero_and_negative_contributions(result):
    posts = [
        tagged(n, ["A"] * 2, score=score) for n, score in enumerate([-1000, -500, 0, 0])
    ]
    posts.append(tagged(9, ["A", "A", "B"], "Negative", score=-750))
    columns = ("entity", "label", "position", "post_no", "contribution")
    assert result("top_posts_per_entity", *columns, tagged_posts=posts) == [
        ("A", "negative", 1, 9, -1),
        ("A", "neutral", 1, 2, 2),
        ("A", "neutral", 2, 3, 2),
        ("A", "neutral", 3, 1, 0),
    ]


def test_compares_each_community_with_all_others_combined(result):
    polls = [
        poll(1, "a", "Altura " * 6 + "surges", community="Bulls"),
        poll(2, "b", "Altura " * 4 + "Galena surges", community="BULLS"),
        poll(3, "c", "Altura " * 9 + "plunges", community=None),
        poll(4, "d", "Altura", community=" bulls"),
    ]
    assert result("community_entity_advice", feed_polls=polls) == [
        ("", "Altura", 9, 9, 0, 0, "Insufficient", 11, "Buy"),
        (" bulls", "Altura", 1, 0, 1, 0, "Insufficient", 19, "Hold"),
        ("bulls", "Altura", 10, 0, 0, 10, "Buy", 10, "Sell"),
    ]


def test_later_votes_and_edits_change_the_advice(result):
    polls = [
        poll(1, "a", "Altura " * 10 + "Galena surges"),
        poll(2, "a", "Altura " * 10 + "plunges", score=500),
        poll(3, "a", "landed late", fetched_at=at(NOW - 1)),
    ]
    assert result("stale_engagement_effect", feed_polls=polls) == [
        ("Altura", 10, 10, "Buy", 10, 20, "Sell", True),
        ("Galena", 1, 1, "Insufficient", 0, 0, "Insufficient", False),
    ]


def test_trends_use_half_open_weekly_windows_and_deduplicated_posts(result):
    timestamps = [
        NOW,
        NOW - WEEK,
        NOW - WEEK - 1,
        NOW - 2 * WEEK,
        NOW - 2 * WEEK - 1,
        None,
    ]
    polls = [
        poll(n, f"p{n}", "Altura " * 4, created_utc=ts)
        for n, ts in enumerate(timestamps)
    ]
    records = [
        record(1, "p0", "Altura " * 9, NOW - 1),
        record(2, "x", "Galena " * 10, NOW - 1),
    ]
    assert result("trending_entities", feed_polls=polls, archive_posts=records) == [
        ("Altura", 4, 8, round(5 / 9, 9), 2),
        ("Galena", 10, 0, 11, 1),
    ]


def test_spelling_variants_are_grouped_by_company_case_and_canonical_name(result):
    posts = [
        tagged(1, ["Altura"] * 10 + ["Altura Motors", "Altura Motorz"], "Positive"),
        tagged(2, ["ALTURA"] * 10 + ["Børéal"] * 9 + ["Boreal"], "Negative"),
        tagged(3, ["BØRÉAL"]),
    ]
    assert result("company_advice", tagged_posts=posts) == [
        ("Altura Inc.", 3, 21, 10, 0, 11, "Hold"),
        ("Børéal SA", 2, 10, 9, 1, 0, "Sell"),
    ]
    assert result("entity_spelling_conflicts", tagged_posts=posts) == [
        ("altura", ["ALTURA", "Altura"], 20, "Hold", True),
        ("børéal", ["BØRÉAL", "Børéal"], 10, "Sell", False),
    ]
    assert result("canonical_entity_advice", tagged_posts=posts) == [
        ("ALTURA", 4, 22, 10, 0, 12, "Hold"),
        ("Boreal", 1, 1, 1, 0, 0, "Insufficient"),
        ("Børéal", 2, 10, 9, 1, 0, "Sell"),
    ]


def test_theme_clusters_are_connected_components_of_pairs_meeting_threshold(result):
    # C and D co-occur in 2 of 40 posts, exactly at the threshold. E and F fall short at 2 of 41.
    entities_per_post = ["AB", "BC", "CD", "EF"] * 2 + ["D"] * 36 + ["F"] * 39 + ["AG"]
    posts = [
        tagged(n, list(entities), "Positive")
        for n, entities in enumerate(entities_per_post)
    ]
    assert result("entity_theme_clusters", tagged_posts=posts) == [
        (entity, "A", 4, 49, "Buy") for entity in "ABCD"
    ]


def test_summing_running_totals_inflates_counts(result):
    first = aggregate(1, "w", 0, {"A": (4, 0, 0, 4)})
    messages = [first, first, aggregate(2, "w", 1, {"A": (6, 0, 0, 6)})]
    messages.append(aggregate(3, None, 0, {"B": (9, 1, 0, 0)}))
    assert result("double_count_audit", aggregate_messages=messages) == [
        ("A", 10, 6, round(10 / 6, 9), "Buy", "Insufficient", True),
        ("B", 9, 0, None, "Insufficient", "Insufficient", False),
    ]


def test_sources_are_reconciled_by_exact_id(result):
    messages = [
        message(1, {"id": "a"}),
        message(1, {"id": "a"}),
        message(2, {"id": ""}),
    ]
    messages += [
        message(3, {"id": "b", "selftext": "x"}),
        message(4, {"id": "b", "selftext": "X"}),
    ]
    polls = [poll(1, "a"), poll(1, "a"), poll(2, "a", selftext=""), poll(3, None)]
    records = [record(1, "a", None), record(2, "A")]
    tables = {"feed_polls": polls, "archive_posts": records, "post_messages": messages}
    assert result("source_reconciliation", **tables) == [
        ("A", 0, 1, 0, 1, "unpublished"),
        ("a", 2, 1, 1, 1, "published"),
        ("b", 0, 0, 2, 2, "republished"),
    ]


def test_tone_agreement_compares_stored_logit_and_lexicon_labels(result):
    posts = [
        tagged(n, [], "POSITIVE", title="Surges", logits=[0, 1, 2]) for n in range(3)
    ]
    posts += [
        tagged(3, [], "positive", logits=[0, 2, 2]),
        tagged(4, [], " positive", logits=[1]),
    ]
    assert result("tone_agreement", tagged_posts=posts) == [
        ("invalid", "invalid", "neutral", 1, 1),
        ("positive", "neutral", "neutral", 1, 0.25),
        ("positive", "positive", "positive", 3, 0.75),
    ]


def test_name_list_precision_and_recall_are_computed_at_post_level(result):
    posts = [
        tagged(1, ["Altura", "Altura", "Unlisted"]),
        tagged(2, [], title="Altura, Galena and Dunmore"),
        tagged(3, ["Galena"], entities=None),
    ]
    assert result("name_list_evaluation", tagged_posts=posts) == [
        ("Altura", 1, 2, 1, 0.5, 1),
        ("Galena", 0, 1, 0, 0, None),
        ("Unlisted", 1, 0, 0, None, 0),
    ]


def test_learned_lexicon_requires_ten_posts_per_word(result):
    posts = [
        tagged(n, [], "Positive", title="Moon moon" + " rare" * (n < 9))
        for n in range(10)
    ]
    posts += [tagged(n, [], "Negative", title="plunges") for n in range(10, 20)]
    log_odds = round(2 * math.log(11), 9)
    assert result(
        "learn_tone_lexicon", tagged_posts=[*posts, tagged(20, [], title="rare")]
    ) == [
        ("moon", 10, 0, log_odds, "positive", False),
        ("plunges", 0, 10, -log_odds, "negative", True),
    ]


def test_entity_index_lists_each_non_blank_post_once(result):
    posts = [
        tagged(7, ["A", " A ", "B"]),
        tagged(-2, ["A"]),
        tagged(3, ["A"], title=" \n"),
    ]
    columns = ("entity", "post_no", "position", "posts")
    assert result("posts_by_entity", *columns, tagged_posts=posts) == [
        ("A", -2, 1, 2),
        ("A", 7, 2, 2),
        ("B", 7, 1, 1),
    ]


def test_newest_posts_sorts_missing_timestamps_last_and_limits_to_100(result):
    timestamps = {"b": None, "a": math.nan, "d": 5, "c": 5, "e": NOW + DAY}
    polls = [
        poll(n, post_id, created_utc=ts)
        for n, (post_id, ts) in enumerate(timestamps.items())
    ]
    polls += [poll(10 + n, f"p{n}", community="Big", created_utc=n) for n in range(101)]
    rows = result("newest_posts", "community", "position", "id", feed_polls=polls)
    assert rows[:100] == [("big", n + 1, f"p{100 - n}") for n in range(100)]
    assert rows[100:] == [
        ("traders", n + 1, post_id) for n, post_id in enumerate("ecdab")
    ]


def test_search_deduplicates_posts_before_matching(result):
    polls = [
        poll(1, "a", "nothing"),
        poll(2, "a", "earnings"),
        poll(3, "b", selftext="lEARNINGS"),
    ]
    polls.append(poll(4, "c", "earn", selftext="ings"))
    records = [record(1, "a", "earnings"), record(2, "d", "earnings", NOW + 1)]
    tables = {"feed_polls": polls, "archive_posts": records}
    matches = result("search_posts", "position", "id", "source", **tables)
    assert matches == [(1, "d", "archive"), (2, "b", "feed")]


def test_skipped_records_do_not_count_toward_unseen_posts_limit(result):
    records = [record(-3, "sent"), record(-2, "p5", ""), record(-1, "p99")]
    records += [record(n, f"p{n}") for n in range(120)]
    tables = {"archive_posts": records, "ingested_ids": [("sent", at(NOW))]}
    assert result("next_unseen_posts", "position", "id", **tables) == [
        (1, "p99"),
        *((n + 2, f"p{n}") for n in range(99)),
    ]


def test_backtest_and_portfolio_avoid_lookahead_bias(result):
    # Altura is a Buy from the 29th on. The older posts on Børéal are labelled only on the 30th.
    def make_timestamps(tagged_day):
        return {
            "created_utc": NOW - 9 * DAY,
            "tagged_at": at(NOW - (31 - tagged_day) * DAY),
        }

    posts = [
        tagged(1, ["Altura", "ALTURA"] * 5, "Positive", **make_timestamps(29)),
        tagged(2, ["Børéal"] * 10, "Negative", **make_timestamps(30)),
    ]
    price_updates = [(29, 80), (30, 1), (30, 100), (30, 0), (31, 150), (32, 120)]
    closes = [("Altura Inc.", day, price) for day, price in price_updates]
    closes += [("Børéal SA", 31, 10), ("Børéal SA", 32, 12)]
    prices = [
        (n, company, january_date(day), price)
        for n, (company, day, price) in enumerate(closes)
    ]
    tables = {"tagged_posts": posts, "daily_prices": prices}

    summary = result("advice_backtest", **tables)
    assert len(summary) == 9 and summary[:4] == [
        (1, "Buy", 2, 2, 0.15, 0.5, round(0.5 / 3, 9)),
        (1, "Hold", 0, 0, None, None, round(0.5 / 3, 9)),
        (1, "Sell", 1, 1, 0.2, 1, round(0.5 / 3, 9)),
        (5, "Buy", 2, 0, None, None, None),
    ]
    assert result("advice_portfolio_job", **tables) == [
        (january_date(29), january_date(30), 0, 0, 0, 0.25, 1, 0),
        (january_date(30), january_date(31), 1, 0, 0.5, 0.5, 1.5, 0),
        (january_date(31), january_date(32), 1, 1, -0.2, 0, 1.2, 0.2),
    ]


def test_lead_lag_detects_tone_leading_price_by_one_day(result):
    up_days = [day % 3 == 0 for day in range(10)]
    titles = [f"Altura Børéal {'surges' if is_up else 'plunges'}" for is_up in up_days]
    polls = [
        poll(n, f"p{n}", title, created_utc=NOW + n * DAY)
        for n, title in enumerate(titles)
    ]
    prices = [
        (n, "Altura Inc.", january_date(31 + n), 2.0 ** sum(up_days[:n]))
        for n in range(11)
    ]
    prices += [(20 + n, "Børéal SA", january_date(31 + n), 7) for n in range(11)]
    assert result("tone_price_lead_lag", feed_polls=polls, daily_prices=prices) == [
        ("Altura Inc.", 1, 10, 1),
        ("Børéal SA", 1, 10, None),
    ]
