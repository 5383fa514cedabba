"""Check that approximate queries stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from crowdtone.plans import advice_sql, estimates, inputs_sql
from tests.comparison import run_sql, collect_sorted_tuples


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_within_error_bound(spark, tables):
    exact = run_sql(
        f"""SELECT entity, count(DISTINCT id) AS posts, count(DISTINCT lower(community)) AS forums
            FROM ({inputs_sql.rule_based_mentions(inputs_sql.POLLS)})
            GROUP BY entity ORDER BY entity""",
        tables,
    )
    estimated = collect_sorted_tuples(estimates.approx_entity_reach(spark, tables))
    for (entity, *counts), row in zip(estimated, exact, strict=True):
        assert entity == row["entity"]
        assert counts == pytest.approx([row["posts"], row["forums"]], rel=0.05)


@pytest.mark.usefixtures("many_partitions")
def test_approx_frequent_entities_are_within_error_bound(spark, tables):
    exact = {
        row["entity"]: row["mentions"]
        for row in run_sql(inputs_sql.MODEL_TOTALS, tables)
    }
    assert_frequent_entities(
        collect_sorted_tuples(estimates.approx_frequent_entities(spark, tables)), exact
    )


def test_finds_frequent_entities_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN 'warm' ELSE string(id) END"
    mentions = spark.range(300_000).selectExpr(f"{expr} AS entity")
    exact = dict(mentions.groupBy("entity").count().collect())
    assert_frequent_entities(
        collect_sorted_tuples(estimates.find_frequent_entities(mentions)), exact
    )


def assert_frequent_entities(estimated, exact):
    total = sum(exact.values())
    assert {e for e, count in exact.items() if count >= 0.002 * total} <= {
        r[0] for r in estimated
    }
    for entity, mentions, total_mentions in estimated:
        assert total_mentions == total
        assert exact[entity] >= 0.001 * total >= abs(mentions - exact[entity])


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    values = defaultdict(list)
    metrics_sql = f"""
        SELECT lower(coalesce(community, '')) AS community, score, comms_num,
               floor(epoch(fetched_at)) - created_utc AS delay_seconds
        FROM ({inputs_sql.FIRST_POLLS})"""
    for row in run_sql(metrics_sql, tables):
        for metric in ("score", "comms_num", "delay_seconds"):
            if row[metric] is not None and math.isfinite(row[metric]):
                values[row["community"], metric].append(row[metric])
    estimated = collect_sorted_tuples(
        estimates.approx_engagement_quantiles(spark, tables)
    )
    assert [row[:2] for row in estimated] == sorted(values)
    for community, metric, num_posts, *quantiles in estimated:
        sorted_values = sorted(values[community, metric])
        assert num_posts == len(sorted_values)
        for prob, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, value in enumerate(sorted_values, 1) if value == quantile
            ]
            assert (
                min(abs(rank - prob * num_posts) for rank in ranks)
                <= 0.005 * num_posts + 1
            )


def test_bootstrap_matches_reference_with_more_resamples(spark, tables):
    post_totals = defaultdict(list)
    for row in run_sql(
        inputs_sql.totals(inputs_sql.MODEL_MENTIONS, "entity, post_no"), tables
    ):
        post_totals[row["entity"]].append(list(row.values())[2:])
    exact = run_sql(
        f"FROM ({advice_sql.ENTITY_ADVICE}) WHERE mentions >= 10 ORDER BY 1", tables
    )
    estimated = collect_sorted_tuples(
        estimates.advice_bootstrap_confidence(spark, tables)
    )
    assert [row[:2] for row in estimated] == [
        (row["entity"], row["advice"]) for row in exact
    ]
    assert estimated == collect_sorted_tuples(
        estimates.advice_bootstrap_confidence(spark, tables)
    )

    errors, rng = [], np.random.default_rng(0)
    for entity, _, *shares in estimated:
        weights = rng.poisson(1, (5000, len(post_totals[entity])))
        mentions, negative, neutral, positive = (
            weights @ np.array(post_totals[entity])
        ).T
        total = positive + negative + neutral
        net_tone = (positive - negative) / np.where(total == 0, 1, total)
        insufficient = (mentions < 10) | (total == 0)
        outcome = np.select(
            [insufficient, net_tone > 0.15, net_tone < -0.15], [3, 0, 2], 1
        )
        errors.append(
            np.abs(np.bincount(outcome, minlength=4) / len(outcome) - shares).max()
        )
        assert sum(shares) == pytest.approx(1)
    assert np.quantile(errors, 0.95) <= 0.1
    assert max(errors) <= 0.2
