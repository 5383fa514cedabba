"""Queries on posts labelled by external models: mentions, totals, advice and its evidence."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.functions.tone import PROBABILITY_COLUMNS
from crowdtone.functions.weights import post_weight
from crowdtone.jobs.datasets import store_entity_index
from crowdtone.jobs.reports import separate_companies
from crowdtone.jobs.upserts import DecayedTotals
from crowdtone.operators import companies, evidence, history, report, tone
from crowdtone.operators.scoring import explode_distinct_orgs, with_orgs
from crowdtone.operators.totals import aggregate_sentiment
from crowdtone.plans import inputs
from crowdtone.session import work_folder
from crowdtone.settings import TONES
from crowdtone.sources.tables import read_table


def tone_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each post's tone logits to probabilities and a label."""
    labelled_posts = tone.tone_from_logits(read_table(spark, data_dir, "tagged_posts"))
    return labelled_posts.select("post_no", *PROBABILITY_COLUMNS, "label")


def org_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every mention of an organisation with its post's tone and weight."""
    mentions = inputs.load_model_mentions(spark, data_dir)
    return mentions.select("post_no", "span_no", "entity", "label", "weight")


def distinct_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct organisations in each post with non-empty text."""
    return with_orgs(read_table(spark, data_dir, "tagged_posts")).select(
        "post_no", "orgs"
    )


def posts_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index from each organisation to all posts that mention it."""
    tagged_posts = read_table(spark, data_dir, "tagged_posts")
    return store_entity_index(tagged_posts, work_folder(spark, "index"))


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mention counts and tone weights per organisation."""
    return inputs.load_model_totals(spark, data_dir)


def entity_sentiment_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per organisation, counting each post once under its predicted tone."""
    return aggregate_sentiment(
        explode_distinct_orgs(_load_logit_labelled_posts(spark, data_dir)),
        by=["entity"],
    )


def overall_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weights of all posts by predicted tone, counting each post once."""
    return aggregate_sentiment(_load_logit_labelled_posts(spark, data_dir))


def entity_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every organisation its shares and its advice."""
    return report.entity_advice(inputs.load_model_totals(spark, data_dir)).drop(*TONES)


def match_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reported entities to companies, writing matched and unmatched ones separately."""
    return separate_companies(
        inputs.load_model_totals(spark, data_dir),
        read_table(spark, data_dir, "company_aliases"),
        work_folder(spark, "companies"),
    )


def company_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advice per company, aggregated across all its aliases."""
    return companies.company_advice(
        inputs.load_model_totals(spark, data_dir),
        read_table(spark, data_dir, "company_aliases"),
    )


def entity_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity names that differ only in case, and flag conflicting advice."""
    return companies.spelling_conflicts(inputs.load_model_totals(spark, data_dir))


def advice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organisation's advice as of the end of each day of the month."""
    mentions = inputs.load_model_mentions(spark, data_dir)
    return history.advice_history(mentions, inputs.FIRST_DAY, inputs.LAST_DAY)


def top_posts_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three posts by contribution for each organisation and tone."""
    return evidence.top_posts(inputs.load_model_posts(spark, data_dir))


def advice_without_top_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag advice that changes when an organisation's top-contributing post is excluded."""
    return evidence.advice_without_top_post(inputs.load_model_posts(spark, data_dir))


def advice_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations by advice over a grid of half-lives, thresholds and minimum counts."""
    return evidence.parameter_sweep(
        inputs.load_model_mentions(spark, data_dir), inputs.WEIGHTING
    )


def decayed_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a table of time-decayed totals up to date by upserting one day at a time."""
    table = DecayedTotals(spark, work_folder(spark, "decayed-totals"))
    table.catch_up(read_table(spark, data_dir, "tagged_posts"))
    return table.read()


def _load_logit_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_posts = tone.tone_from_logits(read_table(spark, data_dir, "tagged_posts"))
    return labelled_posts.filter("label IS NOT NULL").withColumn(
        "weight", post_weight(inputs.WEIGHTING)
    )
