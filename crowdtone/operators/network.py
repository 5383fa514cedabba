"""Co-mention network of organisations: pair counts, centrality and theme clustering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, lit

from crowdtone.functions.advice import advice
from crowdtone.operators.graph import connected_components, page_rank
from crowdtone.operators.hot_keys import join_lookup_table, with_group_aggregates
from crowdtone.operators.scoring import with_orgs
from crowdtone.schemas import TOTAL_COLUMNS
from crowdtone.session import materialize, get_shuffle_partitions
from crowdtone.settings import AdviceRule

# Pair generation is split across tasks for posts that mention more organisations than this.
LONG_LIST_THRESHOLD = 256


def compute_comentions(
    tagged: DataFrame, long_list_threshold: int = LONG_LIST_THRESHOLD
) -> DataFrame:
    """Return all entity pairs that co-occur in at least two posts, with their `jaccard` similarity.

    Short entity lists are paired map-side and pre-aggregated before the shuffle. Long lists are
    also counted exactly, but are first pruned by a prefix filter, so a post that lists an entire
    stock exchange generates only the pairs that could also occur in another post.
    """
    org_lists = materialize(with_orgs(tagged).select("post_no", "orgs"))
    short_lists = org_lists.filter(f"size(orgs) BETWEEN 2 AND {long_list_threshold}")
    long_lists = org_lists.filter(f"size(orgs) > {long_list_threshold}")
    pairs = _pairs(
        short_lists.selectExpr(
            "orgs", "1L AS posts", "posexplode(orgs) AS (place, entity_a)"
        )
    )
    counts = (
        _sum_pair_counts(pairs)
        if long_lists.isEmpty()
        else _sum_pair_counts_with_long_lists(pairs, long_lists)
    )
    post_counts = materialize(
        org_lists.selectExpr("explode(orgs) AS entity").groupBy("entity").count()
    )
    frequent_pairs = materialize(counts.filter("posts >= 2"))
    with_posts_a = join_lookup_table(
        frequent_pairs, post_counts.toDF("entity_a", "posts_a"), ["entity_a"]
    )
    return (
        join_lookup_table(
            with_posts_a, post_counts.toDF("entity_b", "posts_b"), ["entity_b"]
        )
        .select("entity_a", "entity_b", "posts", "posts_a", "posts_b")
        .withColumn("jaccard", expr("posts / (posts_a + posts_b - posts)"))
    )


def compute_pagerank(pairs: DataFrame, damping: float = 0.85) -> DataFrame:
    """Rank entities by weighted PageRank over the pairs from `compute_comentions`."""
    edges = pairs.selectExpr("entity_a AS a", "entity_b AS b", "posts AS weight")
    return page_rank(edges, damping).toDF(
        "entity", "neighbours", "strength", "influence"
    )


def cluster_themes(
    pairs: DataFrame,
    totals: DataFrame,
    min_jaccard: float = 0.05,
    rule: AdviceRule = AdviceRule(),
) -> DataFrame:
    """Cluster similar entities into themes, named after their first member, with advice for each."""
    edges = pairs.filter(f"jaccard >= {min_jaccard}D").selectExpr(
        "entity_a AS a", "entity_b AS b"
    )
    members = connected_components(edges).toDF("entity", "theme")
    themes = with_group_aggregates(
        members.join(totals, "entity", "left").fillna(0),
        "theme",
        "entity",
        members=("sum", "1"),
        **{f"theme_{column}": ("sum", column) for column in TOTAL_COLUMNS},
    )
    return themes.select(
        "entity",
        "theme",
        "members",
        "theme_mentions",
        advice(rule, "theme_").alias("theme_advice"),
    )


def _pairs(exploded_orgs: DataFrame) -> DataFrame:
    """Pair the entity at index `place` of a sorted list with every subsequent entity."""
    return exploded_orgs.selectExpr(
        "entity_a", "explode(slice(orgs, place + 2, size(orgs))) AS entity_b", "posts"
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("entity_a", "entity_b").agg(expr("sum(posts) AS posts"))


def _sum_pair_counts_with_long_lists(
    short_pairs: DataFrame, long_lists: DataFrame
) -> DataFrame:
    """Count pairs across short and long lists. Counts of 2 or more are exact.

    Each entity is pruned from the longest list that contains it. Among posts that share a pair,
    only the one with the longest list can lose it to pruning, so the pair is still generated and
    a single lookup corrects its count.
    """
    post_orgs = long_lists.selectExpr(
        "struct(size(orgs) AS size, post_no) AS post", "explode(orgs) AS name"
    )
    excluded = materialize(post_orgs.groupBy("name").agg(expr("max(post) AS post")))
    pruned_lists = (
        post_orgs.join(excluded, ["name", "post"], "left_anti")
        .groupBy("post")
        .agg(expr("sort_array(collect_list(name)) AS orgs"))
        .groupBy("orgs")
        .agg(expr("count(*) AS posts"))
    )
    exploded_orgs = (
        pruned_lists.withColumn(
            "block",
            expr(f"explode(sequence(0, size(orgs) - 1, {LONG_LIST_THRESHOLD}))"),
        )
        .repartition(get_shuffle_partitions(long_lists.sparkSession), "orgs", "block")
        .selectExpr(
            "*",
            f"posexplode(slice(orgs, block + 1, {LONG_LIST_THRESHOLD})) AS (step, entity_a)",
        )
        .withColumn("place", expr("block + step"))
    )
    counts = (
        _sum_pair_counts(short_pairs.unionByName(_pairs(exploded_orgs)))
        .join(excluded.toDF("entity_a", "held_a"), "entity_a", "left")
        .join(excluded.toDF("entity_b", "held_b"), "entity_b", "left")
        .withColumn("post", least("held_a", "held_b"))
        .withColumn("name", expr("if(post <=> held_a, entity_b, entity_a)"))
    )
    with_corrections = counts.join(
        post_orgs.withColumn("lost", lit(1)), ["name", "post"], "left"
    )
    return with_corrections.selectExpr(
        "entity_a", "entity_b", "posts + coalesce(lost, 0) AS posts"
    )
