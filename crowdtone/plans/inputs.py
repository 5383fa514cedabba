"""Shared settings and input loaders for the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crowdtone.operators.messages import (
    decode_aggregates,
    decode_posts,
    deduplicate_messages,
)
from crowdtone.operators.names import build_name_matcher
from crowdtone.operators.posts import combine_sources, get_first_polls
from crowdtone.operators.scoring import (
    Annotator,
    Scorer,
    explode_org_mentions,
    weight_tagged_posts,
)
from crowdtone.operators.tone import build_lexicon_classifier
from crowdtone.operators.totals import entity_sentiment
from crowdtone.schemas import POST_COLUMNS
from crowdtone.session import repartition_small_scan, work_folder
from crowdtone.settings import POST_TOPIC, Weighting
from crowdtone.sources.tables import read_table
from crowdtone.sources.topics import FolderTopic, filter_topic

# The queries report on January 2024 as of 2024-01-31 00:00 UTC, so results are reproducible.
AS_OF = 1706659200
WEIGHTING = Weighting(as_of=AS_OF)
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 1, 30)

# Train/test split: models are trained on posts before this date and evaluated on the rest.
SPLIT_DAY = date(2024, 1, 24)

WATCHED_COMMUNITY = "QuillmarkTraders"
WATCHED_KEYWORD = "earnings"


def load_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first poll of each feed post."""
    return get_first_polls(read_table(spark, data_dir, "feed_polls"))


def load_post_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw feed polls and archive records."""
    return read_table(spark, data_dir, "feed_polls"), read_table(
        spark, data_dir, "archive_posts"
    )


def load_all_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed and archive posts, deduplicated by id."""
    return combine_sources(*load_post_sources(spark, data_dir))


def post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all messages on the post topic, including redeliveries."""
    return filter_topic(read_table(spark, data_dir, "post_messages"), POST_TOPIC)


def load_aggregate_entries(
    spark: SparkSession, data_dir: str, once: bool = False
) -> DataFrame:
    """Load the decoded aggregate log entries, deduplicating messages first if `once` is set."""
    messages = read_table(spark, data_dir, "aggregate_messages").drop("sent_at")
    return decode_aggregates(
        deduplicate_messages(messages) if once else repartition_small_scan(messages)
    )


def load_model_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and weight the posts that external models labelled with a valid tone."""
    return weight_tagged_posts(read_table(spark, data_dir, "tagged_posts"), WEIGHTING)


def load_model_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per organisation mention in the model-labelled posts."""
    return explode_org_mentions(load_model_posts(spark, data_dir))


def load_model_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per-entity sentiment totals for the model-labelled posts."""
    return entity_sentiment(load_model_mentions(spark, data_dir))


def load_name_matcher(spark: SparkSession, data_dir: str) -> Annotator:
    """Build an annotator that matches names from the `entity_names` table."""
    return build_name_matcher(read_table(spark, data_dir, "entity_names"))


def load_lexicon_classifier(spark: SparkSession, data_dir: str) -> Annotator:
    """Build an annotator that classifies tone using the `tone_lexicon` table."""
    return build_lexicon_classifier(read_table(spark, data_dir, "tone_lexicon"))


def load_rule_based_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Build a scorer from the name matcher and the lexicon classifier."""
    return Scorer(
        load_name_matcher(spark, data_dir),
        load_lexicon_classifier(spark, data_dir),
        WEIGHTING,
    )


def create_topic(spark: SparkSession, name: str) -> FolderTopic:
    """Create an empty topic in the shared work directory."""
    return FolderTopic(spark, work_folder(spark, "topic"), name)


def decode_published_posts(messages: DataFrame) -> DataFrame:
    """Decode post messages as a consumer would, keeping the topic and payload columns."""
    return decode_posts(messages).selectExpr(
        *POST_COLUMNS, "topic", "string(payload) AS payload"
    )
