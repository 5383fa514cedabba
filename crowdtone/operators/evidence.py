"""Supporting evidence and sensitivity analysis for advice."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, explode, expr, lit, min_by, struct

from crowdtone.functions.advice import (
    ADVICE_LABELS,
    advice,
    advice_from_thresholds,
    round_for_ranking,
)
from crowdtone.functions.weights import post_weight
from crowdtone.operators.ordering import top_n_per_group
from crowdtone.operators.posts import POLL_VERSION, normalize_feed
from crowdtone.operators.scoring import Scorer, explode_org_mentions
from crowdtone.operators.totals import (
    entity_sentiment,
    count_mentions,
    compute_post_contributions,
    weight_sums,
)
from crowdtone.schemas import TOTAL_COLUMNS
from crowdtone.session import materialize_as_table
from crowdtone.settings import DAY, TONES, AdviceRule, Weighting


def top_posts(
    scored: DataFrame, limit: int = 3, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Return the top contributing posts per entity and tone, for entities with enough mentions."""
    contributions = compute_post_contributions(scored)
    eligible = count_mentions(explode_org_mentions(scored)).filter(
        f"mentions >= {rule.min_mentions}"
    )
    order = [round_for_ranking("contribution").desc(), asc("post_no")]
    return (
        top_n_per_group(contributions, ["entity", "label"], order, limit)
        .join(eligible, "entity", "left_semi")
        .select(
            "entity",
            "label",
            "position",
            "post_no",
            "title",
            "mentions",
            "contribution",
        )
    )


def advice_without_top_post(
    scored: DataFrame, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Compute each entity's advice with and without its top post; set `fragile` if they differ.

    The remaining posts are re-aggregated, because subtracting a large contribution would lose small
    ones to floating-point rounding. The top post is flagged by joining on entity and post, a join
    key that is never skewed.
    """
    contributions = compute_post_contributions(scored)
    top_post_no = min_by(
        "post_no", struct(-round_for_ranking("contribution"), "post_no")
    )
    top_flags = contributions.groupBy("entity").agg(
        top_post_no.alias("post_no"), expr("true AS top")
    )
    totals = (
        contributions.join(
            materialize_as_table(top_flags), ["entity", "post_no"], "left"
        )
        .groupBy("entity")
        .agg(
            expr("count(*) AS posts"),
            expr("sum(mentions) AS mentions"),
            *weight_sums(weight="contribution"),
            expr("max(if(top, post_no, NULL)) AS top_post_no"),
            expr(
                "try_divide(max(if(top, contribution, NULL)), sum(contribution)) AS top_share"
            ),
            expr("sum(if(top, 0, mentions)) AS rest_mentions"),
            *weight_sums("rest_", where="top IS NULL", weight="contribution"),
        )
    )
    return (
        totals.filter(f"mentions >= {rule.min_mentions}")
        .withColumns({"advice": advice(rule), "rest_advice": advice(rule, "rest_")})
        .select(
            "entity",
            "posts",
            "advice",
            "top_post_no",
            "top_share",
            "rest_mentions",
            "rest_advice",
        )
        .withColumn("fragile", expr("advice <> rest_advice"))
    )


def community_advice(mentions: DataFrame, rule: AdviceRule = AdviceRule()) -> DataFrame:
    """Compare each community's advice on an entity with that of all other communities combined.

    The windows run over totals, one row per community. They sum the preceding and following rows,
    because subtracting the current row from the grand total would lose small weights to
    floating-point rounding.
    """
    preceding, following = (
        f"OVER (PARTITION BY entity ORDER BY community {direction} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        for direction in ("ASC", "DESC")
    )
    other_totals = {
        f"other_{c}": expr(
            f"coalesce(sum({c}) {preceding}, 0) + coalesce(sum({c}) {following}, 0)"
        )
        for c in TOTAL_COLUMNS
    }
    return (
        entity_sentiment(mentions, by=["community"])
        .withColumns(other_totals)
        .filter(f"mentions + other_mentions >= {rule.min_mentions}")
        .withColumns({"advice": advice(rule), "other_advice": advice(rule, "other_")})
        .select(
            "community",
            "entity",
            *TOTAL_COLUMNS,
            "advice",
            "other_mentions",
            "other_advice",
        )
    )


def stale_engagement_effect(
    polls: DataFrame, scorer: Scorer, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Compare each entity's advice based on the first and on the latest version of each post."""
    post_struct = (
        "struct({} AS is_first, title, selftext, score, comms_num, created_utc)".format
    )
    # Keep both versions of a post adjacent so entity extraction runs only once on unchanged text.
    versions = (
        normalize_feed(polls)
        .groupBy("id")
        .agg(
            expr(f"min_by({post_struct('true')}, fetch_id) AS first"),
            expr(f"max_by({post_struct('false')}, {POLL_VERSION}) AS latest"),
        )
        .selectExpr("inline(array(first, latest))")
    )
    aggregates, columns = [], []
    for prefix, condition in (("first_", "is_first"), ("latest_", "NOT is_first")):
        aggregates += [
            expr(f"count_if({condition}) AS {prefix}mentions"),
            expr(f"sum(if({condition}, weight, 0)) AS {prefix}weight"),
            *weight_sums(prefix, where=condition),
        ]
        version_advice = advice(rule, prefix).alias(f"{prefix}advice")
        columns += [f"{prefix}mentions", f"{prefix}weight", version_advice]
    totals = scorer.mentions(versions).groupBy("entity").agg(*aggregates)
    changed = expr("first_advice <> latest_advice")
    return totals.select("entity", *columns).withColumn("changed", changed)


def parameter_sweep(
    mentions: DataFrame,
    weighting: Weighting,
    rule: AdviceRule = AdviceRule(),
    half_life_days: Sequence[int] = (1, 7, 14),
    threshold_percents: Sequence[int] = (5, 15, 30),
    min_mentions: Sequence[int] = (5, 10, 50),
) -> DataFrame:
    """Count entities by advice, and those `changed` from the baseline, per parameter combination.

    Mentions are aggregated once for all half-lives. Only the per-entity totals are exploded across
    the parameter grid.
    """

    def explode_params(df: DataFrame, **params: Sequence[int]) -> DataFrame:
        for name, values in params.items():
            df = df.withColumn(name, explode(lit(list(values))))
        return df

    rule_params = {
        "threshold_percent": threshold_percents,
        "min_mentions": min_mentions,
    }
    weights = {"weight": post_weight(weighting)}
    sums = weight_sums()
    half_life_structs = []
    for days in half_life_days:
        weights[f"weight_{days}"] = post_weight(
            replace(weighting, half_life=days * DAY)
        )
        sums += weight_sums(f"days_{days}_", weight=f"weight_{days}")
        fields = ", ".join(f"days_{days}_{tone} AS {tone}" for tone in TONES)
        half_life_structs.append(f"struct({days} AS half_life_days, {fields})")
    totals = (
        mentions.withColumns(weights)
        .groupBy("entity")
        .agg(expr("count(*) AS mentions"), *sums)
        .withColumn("usual", advice(rule))
        .selectExpr(
            "mentions", "usual", f"inline(array({', '.join(half_life_structs)}))"
        )
    )
    grid_advice = explode_params(totals, **rule_params).withColumn(
        "advice", advice_from_thresholds("threshold_percent / 100", "min_mentions")
    )
    # Add a null-advice placeholder row per combination so it appears even if the input is empty.
    single_row = mentions.sparkSession.range(1, numPartitions=1).select()
    param_grid = explode_params(
        single_row, half_life_days=half_life_days, **rule_params
    )
    return (
        grid_advice.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*param_grid.columns)
        .agg(
            *(
                expr(f"count_if(advice = '{name}') AS {name.lower()}")
                for name in ADVICE_LABELS
            ),
            expr("count_if(advice <> usual) AS changed"),
        )
    )
