"""Queries that score raw posts with the name matcher and lexicon, and aggregate the results."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.functions.tone import PROBABILITY_COLUMNS
from crowdtone.functions.weights import (
    comment_factor,
    post_weight,
    score_factor,
    time_decay,
)
from crowdtone.jobs.datasets import store_daily_sentiment, store_scored_posts
from crowdtone.jobs.reports import run_advice_pipeline
from crowdtone.operators import evidence, history
from crowdtone.operators.posts import normalize_community, normalize_archive
from crowdtone.operators.scoring import explode_entity_spans, with_text
from crowdtone.operators.totals import aggregate_sentiment
from crowdtone.plans import inputs
from crowdtone.session import work_folder
from crowdtone.sources.tables import read_table


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every occurrence of a known entity name from the feed posts."""
    find_entities = inputs.load_name_matcher(spark, data_dir)
    return explode_entity_spans(
        find_entities(with_text(inputs.load_feed_posts(spark, data_dir)))
    )


def classify_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the tone of each feed post using the lexicon."""
    classify = inputs.load_lexicon_classifier(spark, data_dir)
    labelled_posts = classify(with_text(inputs.load_feed_posts(spark, data_dir)))
    return labelled_posts.select("id", "balance", "label", *PROBABILITY_COLUMNS)


def post_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight and its three factors for each live or archived post."""
    weight_columns = {
        "score_factor": score_factor(inputs.WEIGHTING),
        "comment_factor": comment_factor(inputs.WEIGHTING),
        "decay": time_decay(inputs.WEIGHTING),
        "weight": post_weight(inputs.WEIGHTING),
    }
    return (
        inputs.load_all_posts(spark, data_dir)
        .withColumns(weight_columns)
        .select("id", *weight_columns)
    )


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each archived post with its text, entities, tone and weight."""
    return store_scored_posts(
        normalize_archive(read_table(spark, data_dir, "archive_posts")),
        work_folder(spark, "scored"),
        inputs.load_rule_based_scorer(spark, data_dir),
    )


def posts_to_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked Buy, Hold or Sell report from the raw feed and archive."""
    return run_advice_pipeline(
        read_table(spark, data_dir, "feed_polls"),
        read_table(spark, data_dir, "archive_posts"),
        work_folder(spark, "advice"),
        inputs.load_rule_based_scorer(spark, data_dir),
    )


def community_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum post weights by tone for each community."""
    posts = with_text(normalize_community(inputs.load_feed_posts(spark, data_dir)))
    labelled_posts = inputs.load_lexicon_classifier(spark, data_dir)(posts)
    weighted_posts = labelled_posts.withColumn("weight", post_weight(inputs.WEIGHTING))
    return aggregate_sentiment(weighted_posts, by=["community"])


def community_entity_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each community's advice per organisation with that of all others combined."""
    posts = normalize_community(inputs.load_feed_posts(spark, data_dir))
    return evidence.community_advice(
        inputs.load_rule_based_scorer(spark, data_dir).mentions(posts)
    )


def daily_entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every organisation's totals per day, from live and archived posts."""
    return store_daily_sentiment(
        inputs.load_all_posts(spark, data_dir),
        work_folder(spark, "daily"),
        inputs.load_rule_based_scorer(spark, data_dir),
    )


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisations by week-over-week growth in mentions."""
    return history.trending_entities(
        *inputs.load_post_sources(spark, data_dir),
        inputs.load_name_matcher(spark, data_dir),
        inputs.AS_OF
    )


def stale_engagement_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare advice based on each post's first poll with advice based on its latest poll."""
    return evidence.stale_engagement_effect(
        read_table(spark, data_dir, "feed_polls"),
        inputs.load_rule_based_scorer(spark, data_dir),
    )
