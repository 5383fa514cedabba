"""Entity graph queries that link organisations by co-mentions or name variants."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.operators.aliases import alias_groups, canonical_advice
from crowdtone.operators.network import (
    compute_comentions,
    compute_pagerank,
    cluster_themes,
)
from crowdtone.operators.totals import count_mentions
from crowdtone.plans import inputs
from crowdtone.session import work_folder
from crowdtone.sinks.outputs import save_table
from crowdtone.sources.tables import read_table


def entity_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of organisations co-mentioned in at least two posts."""
    return compute_comentions(read_table(spark, data_dir, "tagged_posts"))


def entity_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisations by PageRank in the co-mention graph."""
    return compute_pagerank(entity_comentions(spark, data_dir))


def entity_theme_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-mentioned organisations into themes and compute advice per theme."""
    return cluster_themes(
        entity_comentions(spark, data_dir), inputs.load_model_totals(spark, data_dir)
    )


def entity_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from each organisation name variant to its canonical name."""
    mention_counts = count_mentions(inputs.load_model_mentions(spark, data_dir))
    groups = alias_groups(
        mention_counts, read_table(spark, data_dir, "company_aliases")
    )
    return save_table(groups, work_folder(spark, "aliases"), "canonical_names")


def canonical_entity_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advice per canonical name, aggregating its aliases, case variants and typos."""
    aliases = read_table(spark, data_dir, "company_aliases")
    return canonical_advice(inputs.load_model_totals(spark, data_dir), aliases)
