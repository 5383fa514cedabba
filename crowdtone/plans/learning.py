"""Queries that train a model, save it, and evaluate it on held-out posts."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.learning import (
    calibration,
    company_filter,
    engagement_forecast,
    entity_tagger,
    tone_classifier,
    tone_lexicon,
)
from crowdtone.plans import inputs
from crowdtone.session import work_folder
from crowdtone.sources.tables import read_table


def learn_tone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tone classifier on older labelled posts and predict the tone of newer ones."""
    tagged_posts = read_table(spark, data_dir, "tagged_posts")
    output_dir = work_folder(spark, "tone-classifier")
    return tone_classifier.learn_tone_classifier(
        tagged_posts, output_dir, inputs.SPLIT_DAY
    )


def learn_tone_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that predict positive or negative tone, and flag those already in the lexicon."""
    return tone_lexicon.learn_tone_lexicon(
        read_table(spark, data_dir, "tagged_posts"),
        read_table(spark, data_dir, "tone_lexicon"),
        work_folder(spark, "tone-lexicon"),
    )


def learn_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an entity tagger on older labelled posts and tag organisations in newer ones."""
    tagged_posts = read_table(spark, data_dir, "tagged_posts")
    output_dir = work_folder(spark, "entity-tagger")
    return entity_tagger.learn_entity_tagger(tagged_posts, output_dir, inputs.SPLIT_DAY)


def learn_company_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each entity is a listed company."""
    return company_filter.learn_company_filter(
        inputs.load_model_posts(spark, data_dir),
        read_table(spark, data_dir, "company_aliases"),
        work_folder(spark, "company-filter"),
    )


def calibrate_tone_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the second tone model's logits against the labels using temperature scaling."""
    tagged_posts = read_table(spark, data_dir, "tagged_posts")
    return calibration.calibrate_logits(tagged_posts, work_folder(spark, "calibration"))


def forecast_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final engagement of newer posts from their first polls."""
    polls = read_table(spark, data_dir, "feed_polls")
    output_dir = work_folder(spark, "forecast")
    return engagement_forecast.forecast_engagement(polls, output_dir, inputs.SPLIT_DAY)
