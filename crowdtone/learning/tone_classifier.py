"""Tone classifier trained on labels from an external model.

The model is naive Bayes over the distinct words in a post. It is saved as two tables, `priors` and
`words`, with one column per tone, which keeps the label mapping explicit and scales to any
vocabulary size.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode, expr

from crowdtone.functions.text import words
from crowdtone.functions.tone import (
    PROBABILITY_COLUMNS,
    normalize_tone,
    softmax,
    top_label,
)
from crowdtone.learning.evaluation import is_before, report_metrics
from crowdtone.operators.hot_keys import join_lookup_table
from crowdtone.operators.lookups import apply_per_distinct_text
from crowdtone.operators.scoring import Annotator, with_text
from crowdtone.session import repartition_small_scan
from crowdtone.settings import TONES
from crowdtone.sinks.outputs import save_table

# Feature selection: keep words associated with tone at the 5% significance level. The rest would
# only add noise.
_MIN_CHI_SQUARED = 5.99

_PER_TONE_SCHEMA = ", ".join(f"{tone} double" for tone in TONES)


def train_tone_classifier(tagged: DataFrame, path: str) -> None:
    """Fit the model from the word counts of posts with a valid tone label and save it to `path`."""
    labelled = tagged.select("title", "selftext", normalize_tone().alias("label"))
    examples = labelled.filter("label IS NOT NULL")
    count_exprs = [expr(f"count_if(label = '{tone}') AS {tone}") for tone in TONES]
    total_posts = f"({' + '.join(TONES)})"
    prior_exprs = (
        f"({tone} + 1) / ({total_posts} + {len(TONES)}) AS {tone}" for tone in TONES
    )
    priors = save_table(
        examples.agg(*count_exprs).selectExpr(*prior_exprs), path, "priors"
    ).first()
    expected = {tone: f"({total_posts} * {priors[tone]}D)" for tone in TONES}
    chi_squared = " + ".join(
        f"pow({t} - {expected[t]}, 2) / {expected[t]}" for t in TONES
    )
    weights = (
        with_text(repartition_small_scan(examples))
        .withColumn("word", explode(array_distinct(words("text"))))
        .groupBy("word")
        .agg(*count_exprs)
        .filter(f"{chi_squared} >= {_MIN_CHI_SQUARED}")
        .selectExpr(
            "word", *(f"ln(({tone} + 1) / {priors[tone]}D) AS {tone}" for tone in TONES)
        )
    )
    save_table(weights, path, "words")


def load_tone_classifier(spark: SparkSession, path: str) -> Annotator:
    """Load a classifier as an annotator that adds `label` and three probabilities from `text`."""
    priors = spark.read.schema(_PER_TONE_SCHEMA).parquet(f"{path}/priors").first()
    weights = spark.read.schema(f"word string, {_PER_TONE_SCHEMA}").parquet(
        f"{path}/words"
    )

    def sum_word_weights(texts: DataFrame) -> DataFrame:
        tokens = texts.select(
            "text_key", explode(array_distinct(words("text"))).alias("word")
        )
        return (
            join_lookup_table(tokens, weights, ["word"])
            .groupBy("text_key")
            .agg(*(expr(f"sum({tone}) AS _{tone}") for tone in TONES))
        )

    def classify(posts: DataFrame) -> DataFrame:
        logits = ", ".join(
            f"ln({priors[tone]}D) + coalesce(_{tone}, 0)" for tone in TONES
        )
        return (
            apply_per_distinct_text(posts, sum_word_weights)
            .selectExpr(*posts.columns, f"array({logits}) AS _logits")
            .withColumns(softmax("_logits"))
            .withColumn("label", top_label(f"array({', '.join(PROBABILITY_COLUMNS)})"))
            .drop("_logits")
        )

    return classify


def learn_tone_classifier(tagged: DataFrame, folder: str, split_day: date) -> DataFrame:
    """Train on posts tagged before `split_day`; save the `model`, and `predictions` for the rest."""
    is_train = is_before("tagged_at", split_day)
    path = f"{folder}/model"
    train_tone_classifier(tagged.filter(is_train), path)
    scored = load_tone_classifier(tagged.sparkSession, path)(
        with_text(tagged.filter(~is_train))
    )
    predictions = save_table(
        scored.select(
            "post_no", "label", *PROBABILITY_COLUMNS, normalize_tone().alias("actual")
        ),
        folder,
        "predictions",
    )
    metric_exprs = ("count(actual) AS posts", "avg(int(label = actual)) AS accuracy")
    report_metrics(predictions.selectExpr(*metric_exprs), folder)
    return predictions
