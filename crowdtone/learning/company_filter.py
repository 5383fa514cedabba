"""Classify entities as companies or noise to suggest names missing from the alias table."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    count,
    desc,
    expr,
    lit,
    regexp_extract_all,
)

from crowdtone.learning.evaluation import report_metrics
from crowdtone.operators.companies import match_companies
from crowdtone.operators.hot_keys import join_lookup_table
from crowdtone.operators.scoring import count_mentions_per_post
from crowdtone.session import materialize
from crowdtone.sinks.outputs import save_table

_CASHTAG_PATTERN = r"\$(\p{L}+)"

# Low-cardinality categorical features of an entity, as SQL expressions.
_FEATURE_EXPRESSIONS = {
    "shape": r"""
        regexp_replace(regexp_replace(regexp_replace(entity,
            r'\p{Ll}+', 'a'), r'\p{Lu}+', 'A'), r'\p{N}+', '0')
    """,
    "length": "least(length(entity), 10 + length(entity) div 10)",
    "first word": "if(contains(entity, ' '), lower(substring_index(entity, ' ', 1)), '')",
    "last word": "if(contains(entity, ' '), lower(substring_index(entity, ' ', -1)), '')",
    "mentions": "floor(log2(mentions))",
    "in titles": "ceil(4 * in_titles)",
    "as cashtag": "ceil(2 * as_cashtag)",
    "in polar posts": "round(4 * in_polar_posts)",
}


def estimate_company_probabilities(
    scored_posts: DataFrame,
    aliases: DataFrame,
    min_mentions: int = 3,
    num_folds: int = 10,
) -> DataFrame:
    """Estimate the `probability` that each entity is `listed` from spelling and usage features.

    Uses cross-fitted naive Bayes: each entity is scored with out-of-fold counts only. Names that
    differ only in case share a label, so they are put in one fold. One aggregation fits all folds.
    """
    cashtags = array_distinct(regexp_extract_all("selftext", lit(_CASHTAG_PATTERN)))
    entity_stats = (
        count_mentions_per_post(scored_posts.withColumn("cashtags", cashtags))
        .groupBy("entity")
        .agg(
            expr("sum(mentions) AS mentions"),
            expr("count_if(contains(title, entity)) / count(*) AS in_titles"),
            expr("count_if(array_contains(cashtags, entity)) / count(*) AS as_cashtag"),
            expr("count_if(label <> 'neutral') / count(*) AS in_polar_posts"),
        )
    )
    features = ", ".join(
        f"concat('{name}: ', {sql})" for name, sql in _FEATURE_EXPRESSIONS.items()
    )
    examples = materialize(
        match_companies(
            entity_stats.filter(f"mentions >= {min_mentions}"), aliases
        ).selectExpr(
            "entity",
            "mentions",
            "company IS NOT NULL AS listed",
            f"pmod(xxhash64(lower(entity)), {num_folds}) AS fold",
            f"explode(array('prior', {features})) AS clue",
        )
    )
    out_of_fold_count = "sum({0}) OVER (PARTITION BY clue) - {0} AS {0}".format
    counts = (
        examples.groupBy("clue", "fold")
        .agg(expr("count_if(listed) AS yes"), expr("count_if(NOT listed) AS no"))
        .selectExpr("clue", "fold", out_of_fold_count("yes"), out_of_fold_count("no"))
    )
    # Smooth each feature value's positive rate towards the prior, so rare values have less weight.
    log_odds = """
        aggregate(counts, ln(prior / (1 - prior)), (total, clue) ->
            total + ln((clue.yes / prior + 2) / (clue.no / (1 - prior) + 2)))
    """
    return (
        join_lookup_table(examples, counts, ["clue", "fold"])
        .groupBy("entity", "mentions", "listed")
        .agg(
            expr("max(if(clue = 'prior', (yes + 1) / (yes + no + 2), NULL)) AS prior"),
            expr(
                "sort_array(collect_list(if(clue = 'prior', NULL, struct(yes, no)))) AS counts"
            ),
        )
        .selectExpr(
            "entity", "mentions", "listed", f"1 / (1 + exp(-{log_odds})) AS probability"
        )
    )


def learn_company_filter(
    scored_posts: DataFrame, aliases: DataFrame, folder: str
) -> DataFrame:
    """Return all predictions; write unlisted entities to `suggestions`, most probable first."""
    predictions = materialize(estimate_company_probabilities(scored_posts, aliases))
    suggestions = predictions.filter("NOT listed").orderBy(
        desc("probability"), "entity"
    )
    save_table(suggestions.drop("listed"), folder, "suggestions")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    roc_auc = evaluator.evaluate(
        predictions.selectExpr("probability", "double(listed) AS label")
    )
    metrics = predictions.agg(
        count("*").alias("entities"), lit(roc_auc).alias("roc_area")
    )
    report_metrics(metrics, folder)
    return predictions
