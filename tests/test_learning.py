"""Test that trained models outperform their baselines on held-out posts."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from crowdtone import Weighting
from crowdtone.learning import entity_tagger
from crowdtone.learning.calibration import calibrate_logits
from crowdtone.learning.company_filter import (
    estimate_company_probabilities,
    learn_company_filter,
)
from crowdtone.learning.engagement_forecast import (
    forecast_engagement,
    predict_engagement,
)
from crowdtone.learning.entity_tagger import (
    learn_entity_tagger,
    name_candidates,
    tag_organisations,
    train_entity_tagger,
)
from crowdtone.learning.tone_classifier import learn_tone_classifier
from crowdtone.operators.posts import get_first_polls
from crowdtone.plans import inputs, inputs_sql, learning
from crowdtone.session import materialize
from crowdtone.settings import TONES
from crowdtone.sources.tables import read_table
from tests.comparison import run_sql, collect_sorted_tuples
from tests.samples import NOW, at, make_df, poll, tagged


def metrics(spark, folder):
    return spark.read.parquet(f"{folder}/metrics").first()


def test_tone_classifier_beats_majority_class_baseline(spark, data_dir, folder):
    posts = read_table(spark, data_dir, "tagged_posts")
    rows = learn_tone_classifier(posts, folder, inputs.SPLIT_DAY).collect()
    assert len(rows) == posts.filter("tagged_at >= '2024-01-24T00:00:00Z'").count()
    assert all(sum(row[2:5]) == pytest.approx(1) for row in rows)
    assert all(row[f"p_{row.label}"] == max(row[2:5]) for row in rows)
    labeled = [row for row in rows if row.actual]
    accuracy = np.mean([row.label == row.actual for row in labeled])
    assert (
        accuracy
        >= max(Counter(row.actual for row in labeled).values()) / len(labeled) + 0.3
    )
    assert metrics(spark, folder).accuracy == pytest.approx(accuracy)


def test_tone_classifier_does_not_train_on_holdout_posts(spark, folder):
    def make_posts(start_id, day_offset, even_tone, odd_tone):
        timestamp = at(NOW + day_offset * 86400)
        return [
            tagged(
                start_id + n,
                [],
                [even_tone, odd_tone][n % 2],
                title=["moon", "doom"][n % 2],
                tagged_at=timestamp,
            )
            for n in range(40)
        ]

    rows = (
        make_posts(0, -1, "Positive", "Negative")
        + make_posts(100, 0, "Negative", "Positive") * 5
    )
    rows.append(tagged(999, [], None, title=None))
    predictions = learn_tone_classifier(
        make_df(spark, "tagged_posts", rows), folder, date(2024, 1, 31)
    )
    assert collect_sorted_tuples(predictions.select("label", "actual").distinct()) == [
        ("negative", "positive"),
        ("negative", None),
        ("positive", "negative"),
    ]


def test_entity_tagger_finds_known_and_unseen_names(spark, data_dir, folder):
    posts = run_sql(
        f"""SELECT post_no, orgs, {inputs_sql.JOINED_TEXT} AS text,
                   tagged_at < '2024-01-24T00:00:00Z' AS older
            FROM ({inputs_sql.POSTS_WITH_ORGS}) WHERE entities IS NOT NULL""",
        data_dir,
    )
    known_names = {name for post in posts if post["older"] for name in post["orgs"]}
    holdout_posts = {post["post_no"]: post for post in posts if not post["older"]}
    expected = {
        (post_no, name)
        for post_no, post in holdout_posts.items()
        for name in post["orgs"]
    }
    posts_df = read_table(spark, data_dir, "tagged_posts")
    rows = collect_sorted_tuples(
        learn_entity_tagger(posts_df, folder, inputs.SPLIT_DAY)
    )
    for post_no, name, is_known in rows:
        assert (
            name
            and name in holdout_posts[post_no]["text"]
            and is_known == (name in known_names)
        )
    predicted = {row[:2] for row in rows}
    assert len(predicted) == len(rows)
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) >= 0.7
    unseen_mentions = {pair for pair in expected if pair[1] not in known_names}
    assert len(predicted & unseen_mentions) >= 0.1 * len(unseen_mentions)
    assert metrics(spark, folder).recall == pytest.approx(
        len(predicted & expected) / len(expected)
    )

    long_post = tagged(
        1, [], selftext="and so on " * 4000 + ". Compared with QQXZW, it is flat."
    )
    saved_model = PipelineModel.load(f"{folder}/model")
    long_post_tags = tag_organisations(
        make_df(spark, "tagged_posts", [long_post]), saved_model
    )
    assert (1, "QQXZW") in long_post_tags.collect()


def test_entity_tagger_learns_long_names(spark):
    name = "First Second Third Fourth Fifth Bank of Sixth & Seventh Holdings"
    posts = make_df(
        spark,
        "post_no bigint, title string, selftext string, orgs array<string>",
        [(n, f"Monday brought {name}, again", None, [name]) for n in range(20)],
    )
    assert tag_organisations(posts.limit(1), train_entity_tagger(posts)).collect() == [
        (0, name)
    ]


def test_tagger_partitions_scale_with_input_without_changing_model(spark, monkeypatch):
    max_partition_sizes = []

    def record_max_partition_size(df):
        max_partition_sizes.append(
            max(Counter(df.selectExpr("spark_partition_id()").collect()).values())
        )
        return df

    def fit_coefficients(posts_per_core):
        posts = spark.range(
            posts_per_core * spark.sparkContext.defaultParallelism
        ).selectExpr(
            "format_string('Monday brought Firm%05d, again', id) AS title",
            "'Sold' AS selftext",
            "array(format_string('Firm%05d', id)) AS orgs",
        )
        return train_entity_tagger(posts).stages[-1].coefficients.toArray()

    expected = fit_coefficients(200)
    original_conf = spark.conf.getAll
    monkeypatch.setattr(entity_tagger, "_COUNTING_BYTES", 2000, raising=False)
    monkeypatch.setattr(
        entity_tagger,
        "materialize",
        lambda df: record_max_partition_size(materialize(df)),
    )
    monkeypatch.setattr(
        entity_tagger,
        "name_candidates",
        lambda *args: record_max_partition_size(name_candidates(*args)),
    )
    fit_coefficients(50)
    assert fit_coefficients(200) == pytest.approx(expected, abs=1e-6)
    base_candidates, base_examples, scaled_candidates, scaled_examples = (
        max_partition_sizes
    )
    assert (
        scaled_candidates < 1.5 * base_candidates
        and scaled_examples < 1.5 * base_examples
    )
    assert spark.conf.getAll == original_conf


def test_company_filter_ranks_listed_names_first(spark, data_dir, folder):
    aliases = read_table(spark, data_dir, "company_aliases")
    rows = learn_company_filter(
        inputs.load_model_posts(spark, data_dir), aliases, folder
    ).collect()
    listed, unlisted = (
        np.array([r.probability for r in rows if r.listed == x]) for x in (1, 0)
    )
    roc_auc = (np.sign(listed[:, None] - unlisted).mean() + 1) / 2
    assert roc_auc >= 0.7
    assert metrics(spark, folder).roc_area == pytest.approx(roc_auc)
    suggested = [
        row.probability for row in spark.read.parquet(f"{folder}/suggestions").collect()
    ]
    assert suggested == sorted(unlisted, reverse=True)


def test_company_filter_has_no_label_leakage(spark, odd_dir):
    def score_entity(aliases):
        scored = estimate_company_probabilities(
            inputs.load_model_posts(spark, odd_dir), aliases
        )
        return (
            scored.filter("entity = 'Altura'").select("listed", "probability").first()
        )

    aliases = read_table(spark, odd_dir, "company_aliases")
    with_label = score_entity(aliases)
    without_label = score_entity(aliases.filter("company_alias <> 'altura'"))
    assert (with_label.listed, without_label.listed) == (True, False)
    assert with_label.probability == without_label.probability


def test_calibration_minimizes_log_loss(spark, data_dir):
    rows = run_sql(
        f"""SELECT logits, lower(tone) AS tone FROM tagged_posts
            WHERE {inputs_sql.LOGIT_LABEL} IS NOT NULL AND lower(tone) IN {inputs_sql.TONES}""",
        data_dir,
    )
    logits = np.array([row["logits"] for row in rows])
    target_logits = np.array([row["logits"][TONES.index(row["tone"])] for row in rows])

    def log_loss(temperature):
        return np.mean(
            np.logaddexp.reduce(logits / temperature, axis=1)
            - target_logits / temperature
        )

    post_count, temperature, loss_before, loss_after = learning.calibrate_tone_logits(
        spark, data_dir
    ).first()
    assert (post_count, loss_before, loss_after) == pytest.approx(
        (len(rows), log_loss(1), log_loss(temperature))
    )
    assert (
        log_loss(temperature * (1 - 1e-6))
        > log_loss(temperature)
        < log_loss(temperature * (1 + 1e-6))
    )


@pytest.mark.parametrize(
    ("logits", "temperature"),
    [
        ([2, 2, 2], 1),
        ([0, 1, 0], 0.05),
        ([0, 9000, 0], 0.05),
        ([1, 0, 0], 20),
        (None, None),
    ],
)
def test_calibration_temperature_boundary_cases(spark, folder, logits, temperature):
    posts = make_df(spark, "tagged_posts", [tagged(1, [], "Neutral", logits=logits)])
    assert calibrate_logits(posts, folder).first().temperature == temperature


@pytest.mark.parametrize(("tone", "loss"), [("Positive", 0), ("Negative", 1e307)])
def test_calibration_handles_logit_difference_overflow(spark, folder, tone, loss):
    posts = make_df(
        spark, "tagged_posts", [tagged(1, [], tone, logits=[-1e308, 0, 1e308])]
    )
    (result,) = calibrate_logits(posts, folder).collect()
    assert result.loss_after == pytest.approx(loss)


def test_forecast_beats_first_poll_baseline(spark, data_dir, folder):
    engagement = inputs_sql.weight(now="-1e308")
    expected = run_sql(
        f"""SELECT id, early.engagement AS first, late.engagement AS last
            FROM (SELECT *, {engagement} AS engagement FROM ({inputs_sql.FIRST_POLLS})) early
            JOIN (SELECT *, {engagement} AS engagement FROM ({inputs_sql.LATEST_POLLS})) late
                USING (id)
            WHERE late.fetched_at > early.fetched_at AND early.fetched_at >= '2024-01-24T00:00:00Z'
            ORDER BY id""",
        data_dir,
    )
    polls = read_table(spark, data_dir, "feed_polls")
    rows = collect_sorted_tuples(forecast_engagement(polls, folder, inputs.SPLIT_DAY))
    assert [row[:3] for row in rows] == [tuple(row.values()) for row in expected]
    baseline, actual, predicted = np.array([row[1:] for row in rows]).T
    rmse = [
        np.sqrt(np.mean((estimate - actual) ** 2)) for estimate in (predicted, baseline)
    ]
    assert predicted.max() <= 4
    assert rmse[0] <= 0.92 * rmse[1]
    assert list(metrics(spark, folder)) == pytest.approx(rmse)

    nan_time_polls = get_first_polls(
        make_df(spark, "feed_polls", [poll(1, "a", created_utc=float("nan"))])
    )
    saved_model = PipelineModel.load(f"{folder}/model")
    assert np.isfinite(
        predict_engagement(nan_time_polls, saved_model, Weighting()).first().predicted
    )
