"""Alerts for every post that changes an organisation's advice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crowdtone.functions.advice import advice
from crowdtone.operators.ordering import with_running_sums
from crowdtone.operators.scoring import weight_tagged_posts
from crowdtone.operators.totals import compute_post_contributions
from crowdtone.schemas import TOTAL_COLUMNS, TOTALS_SCHEMA
from crowdtone.session import cached
from crowdtone.settings import TONES, AdviceRule, Weighting
from crowdtone.sinks.batch_log import BatchLog
from crowdtone.sinks.kept_table import VersionedTable
from crowdtone.streaming.job import StreamJob

_ALERT_SCHEMA = "entity string, post_no bigint, old_advice string, new_advice string, mentions bigint"


def advice_alerts_job(
    tagged_posts: DataFrame,
    folder: str,
    weighting: Weighting,
    rule: AdviceRule = AdviceRule(),
) -> StreamJob:
    """Build a job that appends an alert for each advice change, including changes within a batch.

    Batches must arrive in `post_no` order. A stateful function per entity would process all posts
    of a hot key in one task. Running sums compute the same per-post totals in parallel.
    """
    totals = VersionedTable(
        tagged_posts.sparkSession,
        f"{folder}/totals",
        TOTALS_SCHEMA,
        _get_latest_totals,
        "entity",
    )
    alerts = BatchLog(tagged_posts.sparkSession, f"{folder}/alerts", _ALERT_SCHEMA)

    def process_batch(posts: DataFrame, batch_id: int) -> None:
        if batch_id <= totals.version:
            return
        # Stored totals have a null `post_no`, so they sort before the batch's posts.
        with cached(posts):
            increments = totals.read(among=posts).unionByName(
                posts, allowMissingColumns=True
            )
            running_totals = with_running_sums(
                increments, "entity", "post_no", TOTAL_COLUMNS
            )
        alerts.append(batch_id, _detect_advice_changes(running_totals, rule))
        new_totals = running_totals.selectExpr(
            "entity", *(f"after_{c} AS {c}" for c in TOTAL_COLUMNS)
        )
        totals.merge(batch_id, _get_latest_totals(new_totals))

    contributions = compute_post_contributions(
        weight_tagged_posts(tagged_posts, weighting)
    ).selectExpr(
        "entity",
        "post_no",
        "mentions",
        *(f"if(label = '{tone}', contribution, 0) AS {tone}" for tone in TONES),
    )
    return StreamJob.per_batch(
        contributions, "append", process_batch, folder, alerts.read
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    latest_values = (
        expr(f"max_by({column}, mentions) AS {column}") for column in TOTAL_COLUMNS
    )
    return totals.groupBy("entity").agg(*latest_values)


def _detect_advice_changes(running_totals: DataFrame, rule: AdviceRule) -> DataFrame:
    return running_totals.select(
        "entity",
        "post_no",
        advice(rule, "before_").alias("old_advice"),
        advice(rule, "after_").alias("new_advice"),
        expr("after_mentions AS mentions"),
    ).filter("post_no IS NOT NULL AND old_advice <> new_advice")
