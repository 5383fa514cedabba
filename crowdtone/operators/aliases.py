"""Entity resolution: map case variants, known aliases and typos to one canonical name."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, md5, posexplode_outer

from crowdtone.functions.advice import advice
from crowdtone.operators.graph import connected_components
from crowdtone.operators.hot_keys import with_group_aggregates
from crowdtone.operators.totals import total_sums
from crowdtone.session import materialize, materialize_as_table, get_shuffle_partitions
from crowdtone.settings import AdviceRule

# Shorter names, especially tickers, can differ by one letter without being typos.
MIN_TYPO_LENGTH = 10

# Base and Mersenne prime modulus of the polynomial hash used for names.
_HASH_BASE = 0x5851F42D4C957F2D14057B7EF767814F
_HASH_MODULUS = 2**127 - 1


def alias_groups(
    counts: DataFrame, aliases: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Map each entity in `counts` to its `canonical` name, the most mentioned name in its group.

    Entities are linked if they differ only in case, are aliases of the same company, or have at
    least `min_typo_length` characters and an edit distance of 1. Groups are connected components.

    Blocking keys avoid pairwise comparisons. Each name is linked to one anchor name per key, so
    the number of edges stays linear in the total length of the names.
    """
    entities = materialize(
        counts.selectExpr("entity", "mentions", "lower(entity) AS folded")
    )
    # Each name fans out into many keys, so this shuffle must not be coalesced based on its size.
    lowercase_names = entities.select("folded").repartition(
        get_shuffle_partitions(counts.sparkSession), "folded"
    )
    names = lowercase_names.distinct().withColumn("node", md5("folded"))
    blocking_keys = materialize_as_table(
        _build_blocking_keys(names, aliases, min_typo_length)
    )
    anchors = (
        blocking_keys.groupBy("key", "place")
        .agg(expr("min(if(anchors, node, NULL)) AS anchor"), expr("count(*) AS names"))
        .filter("names > 1 AND anchor IS NOT NULL")
    )
    edges = blocking_keys.join(anchors, ["key", "place"]).selectExpr(
        "node AS a", "anchor AS b"
    )
    entity_components = (
        entities.withColumn("node", md5("folded"))
        .join(connected_components(edges), "node", "left")
        .selectExpr("entity", "mentions", "coalesce(component, node) AS component")
    )
    groups = with_group_aggregates(
        entity_components,
        "component",
        "entity",
        best=("min", "struct(-mentions, entity)"),
        members=("sum", "1"),
        group_mentions=("sum", "mentions"),
    )
    return groups.selectExpr(
        "entity", "best.entity AS canonical", "members", "group_mentions"
    )


def canonical_advice(
    totals: DataFrame, aliases: DataFrame, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Compute advice per canonical name from `alias_groups`, including typos and case variants."""
    materialized = materialize(totals)
    return (
        materialized.join(
            alias_groups(materialized, aliases).select("entity", "canonical"), "entity"
        )
        .groupBy("canonical")
        .agg(expr("count(*) AS spellings"), *total_sums())
        .withColumn("advice", advice(rule))
    )


def _build_blocking_keys(
    names: DataFrame, aliases: DataFrame, min_typo_length: int
) -> DataFrame:
    """Return rows of `node`, `key`, `place` and `anchors`. Names and keys are shuffled as hashes.

    Nodes that share a `key` and `place` are linked if at least one of them is an anchor:

    - `place` = -1: the aliases of a company;
    - `place` = 0: a full name (the anchor) and the names that match it after one deletion;
    - `place` >= 1: the names that match after deleting the character at that position.
    """
    long_names = names.filter(f"length(folded) >= {min_typo_length}")
    alias_keys = names.join(aliases, expr("folded = company_alias")).selectExpr(
        "node", "unhex(md5(company)) AS key", "-1 AS place", "true AS anchors"
    )
    hashes = arrow_udf(_deletion_hashes, "array<binary>")("folded")
    typo_keys = (
        long_names.select("node", posexplode_outer(hashes).alias("cut", "key"))
        .withColumn("place", expr("explode(array_distinct(array(cut, 0)))"))
        .selectExpr("node", "key", "place", "place = cut AS anchors")
    )
    return alias_keys.unionByName(typo_keys)


def _deletion_hashes(names: pa.Array) -> pa.Array:
    """Hash each name and then its single-character deletions, in time linear in its length."""

    def hash_variants(name: str) -> list[bytes]:
        suffix_hashes = [0]
        for char in reversed(name):
            suffix_hashes.append(
                (suffix_hashes[-1] * _HASH_BASE + ord(char) + 1) % _HASH_MODULUS
            )
        values = [suffix_hashes.pop()]
        prefix_hash = 0
        power = 1
        for char in name:
            values.append((prefix_hash + power * suffix_hashes.pop()) % _HASH_MODULUS)
            prefix_hash = prefix_hash + power * (ord(char) + 1)
            power = power * _HASH_BASE % _HASH_MODULUS
        return [value.to_bytes(16) for value in values]

    return pa.array(map(hash_variants, names.to_pylist()), pa.list_(pa.binary()))
