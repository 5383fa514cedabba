"""Forecast a post's final engagement from its first poll."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from crowdtone.functions.times import is_valid_epoch
from crowdtone.functions.weights import comment_factor, engagement, score_factor
from crowdtone.learning.evaluation import constant_model, is_before, report_metrics
from crowdtone.operators.posts import POLL_VERSION, normalize_feed
from crowdtone.session import materialize
from crowdtone.settings import HOUR, Weighting
from crowdtone.sinks.outputs import replacing, save_table

# The model combines engagement projections with votes and comments scaled by each of these factors.
_GROWTH_FACTORS = (1.5, 3, 8)
_MAX_ENGAGEMENT = 4


def get_repolled_posts(polls: DataFrame, weighting: Weighting) -> DataFrame:
    """Return the first poll of each post polled again later, with its first and last engagement."""
    counts = normalize_feed(polls).select(
        "id", "fetch_id", "fetched_at", "score", "comms_num", "created_utc"
    )
    return (
        counts.withColumn("first_engagement", engagement(weighting))
        .groupBy("id")
        .agg(
            expr("min_by(struct(*), fetch_id) AS poll"),
            expr(f"max_by(first_engagement, {POLL_VERSION}) AS last_engagement"),
            expr("max(fetched_at) AS last_fetched_at"),
        )
        .filter("last_fetched_at > poll.fetched_at")
        .select("poll.*", "last_engagement")
    )


def train_forecast(posts: DataFrame, weighting: Weighting) -> PipelineModel:
    """Fit a ridge regression of engagement gain on the output of `get_repolled_posts`.

    If there are no training examples, the returned model predicts zero gain.
    """
    examples = _with_features(posts, weighting)
    feature_columns = [
        column for column in examples.columns if column not in posts.columns
    ]
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-3),
    ]
    train_df = examples.withColumn("label", expr("last_engagement - first_engagement"))
    return (
        constant_model(0.0)
        if train_df.isEmpty()
        else Pipeline(stages=stages).fit(train_df)
    )


def predict_engagement(
    posts: DataFrame, model: PipelineModel, weighting: Weighting
) -> DataFrame:
    """Add the `predicted` final engagement to each post's first poll."""
    gains = model.transform(_with_features(posts, weighting))
    predicted = least(engagement(weighting) + col("prediction"), lit(_MAX_ENGAGEMENT))
    return gains.select(*posts.columns, predicted.alias("predicted"))


def forecast_engagement(
    polls: DataFrame, folder: str, split_day: date, weighting: Weighting = Weighting()
) -> DataFrame:
    """Train on posts first polled before `split_day`; save `model` and holdout `predictions`."""
    posts = materialize(get_repolled_posts(polls, weighting))
    is_train = is_before("fetched_at", split_day)
    model = train_forecast(posts.filter(is_train), weighting)
    with replacing(polls.sparkSession, folder) as staging_dir:
        model.save(staging_dir / "model")
    forecast = predict_engagement(posts.filter(~is_train), model, weighting)
    columns = ("id", "first_engagement", "last_engagement", "predicted")
    predictions = save_table(forecast.select(*columns), folder, "predictions")
    metrics = predictions.selectExpr(
        "sqrt(avg(pow(predicted - last_engagement, 2))) AS forecast_rmse",
        "sqrt(avg(pow(first_engagement - last_engagement, 2))) AS first_poll_rmse",
    )
    report_metrics(metrics, folder)
    return predictions


def _with_features(posts: DataFrame, weighting: Weighting) -> DataFrame:
    """Add raw and recency-weighted gains for each growth factor, since newer posts grow most."""
    baseline = engagement(weighting)
    age = "greatest(unix_seconds(fetched_at) - created_utc, 0)"
    recency = when(is_valid_epoch(), expr(f"exp(-{age} / {HOUR})")).otherwise(0.3)
    features = {"youth": recency}
    for column in ("score", "comms_num"):
        is_missing = expr(f"double({column} IS NULL)")
        features |= {
            f"no_{column}": is_missing,
            f"engaged_no_{column}": is_missing * (baseline - 1),
        }
    for index, factor in enumerate(_GROWTH_FACTORS):
        vote_weight = score_factor(weighting, f"score * {factor}D")
        comment_weight = comment_factor(weighting, f"comms_num * {factor}D")
        gain = greatest(vote_weight * comment_weight - baseline, lit(-1))
        features |= {f"gain_{index}": gain, f"young_gain_{index}": recency * gain}
    return posts.withColumns(features)
