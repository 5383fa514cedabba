"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.jobs.datasets import store_reach
from crowdtone.operators.bootstrap import bootstrap_confidence
from crowdtone.operators.sketches import (
    estimate_engagement_quantiles,
    find_frequent_entities,
)
from crowdtone.plans import inputs
from crowdtone.session import work_folder
from crowdtone.sources.tables import read_table


def approx_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct posts and communities that mention each organisation."""
    return store_reach(
        read_table(spark, data_dir, "feed_polls"),
        work_folder(spark, "reach"),
        inputs.load_name_matcher(spark, data_dir),
    )


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the organisations with at least 0.2% of all mentions, in bounded memory."""
    return find_frequent_entities(inputs.load_model_mentions(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of votes, comments and ingestion latency per community."""
    return estimate_engagement_quantiles(inputs.load_feed_posts(spark, data_dir))


def advice_bootstrap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of each advice outcome by bootstrap resampling of the posts."""
    return bootstrap_confidence(inputs.load_model_posts(spark, data_dir))
