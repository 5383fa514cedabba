"""Incrementally update totals for vote changes, edits and removals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from crowdtone.functions.text import project_spans
from crowdtone.operators.posts import POLL_VERSION, get_latest_polls, newest_versions
from crowdtone.operators.scoring import Scorer, count_mentions_per_post
from crowdtone.operators.totals import weight_sums
from crowdtone.session import cached, materialize
from crowdtone.sinks.kept_table import VersionedTable
from crowdtone.streaming.job import StreamJob

_VERSIONS_SCHEMA = (
    "id string, fetched_at timestamp, fetch_id bigint, "
    "scores struct<entities:array<struct<text:string,label:string>>,label:string,weight:double>"
)

# Weights are stored as `amount * 10 ** magnitude`.
_AMOUNT_TYPE = "decimal(38,16)"
_PARTIAL_SUMS_SCHEMA = f"entity string, label string, magnitude bigint, mentions bigint, amount {_AMOUNT_TYPE}"


def revised_totals_job(polls: DataFrame, folder: str, scorer: Scorer) -> StreamJob:
    """Maintain totals that include only the latest version of each post.

    The job stores each post's scores and retracts them when a newer version arrives. Floating-point
    retractions would leave permanent rounding errors, so sums are stored as decimals and bucketed
    by order of magnitude, which makes retractions cancel exactly.
    """
    spark = polls.sparkSession
    versions = VersionedTable(
        spark, f"{folder}/versions", _VERSIONS_SCHEMA, newest_versions, lookup_by="id"
    )
    partial_sums = VersionedTable(
        spark, f"{folder}/totals", _PARTIAL_SUMS_SCHEMA, _sum_deltas
    )

    def apply_revisions(batch: DataFrame, batch_id: int) -> None:
        scores = struct(project_spans().alias("entities"), "label", "weight").alias(
            "scores"
        )
        with cached(get_latest_polls(batch)) as latest_polls:
            stored_versions = versions.read(among=latest_polls).selectExpr(
                "id", f"{POLL_VERSION} AS old_version", "scores AS old_scores"
            )
            new_versions = latest_polls.join(stored_versions, "id", "left").filter(
                f"old_version IS NULL OR {POLL_VERSION} > old_version"
            )
            revisions = materialize(
                scorer.score(new_versions).select(
                    "id", "fetched_at", "fetch_id", scores, "old_scores"
                )
            )
        # Merge totals first so a retry still sees the old versions until both tables are committed.
        partial_sums.merge(batch_id, _sum_deltas(_build_revision_deltas(revisions)))
        versions.merge(batch_id, revisions.drop("old_scores"))

    return StreamJob.per_batch(
        polls,
        "append",
        apply_revisions,
        folder,
        lambda: _compute_entity_totals(partial_sums.read()),
    )


def _build_revision_deltas(revisions: DataFrame) -> DataFrame:
    """Return deltas per revised post and entity that retract old scores and add new ones."""
    signed_scores = (
        revisions.filter("NOT scores <=> old_scores")
        .selectExpr("explode(map(-1, old_scores, 1, scores)) AS (sign, scores)")
        .selectExpr("sign", "scores.*")
        .withColumn(
            "magnitude", expr("floor(log10(greatest(abs(weight), 1e-300)) / 6) * 6")
        )
    )
    amount_expr = (
        f"CAST(sign * mentions * weight / pow(10, magnitude) AS {_AMOUNT_TYPE})"
    )
    return count_mentions_per_post(signed_scores).selectExpr(
        "entity",
        "label",
        "magnitude",
        "sign * mentions AS mentions",
        f"{amount_expr} AS amount",
    )


def _sum_deltas(bookings: DataFrame) -> DataFrame:
    return (
        bookings.groupBy("entity", "label", "magnitude")
        .agg(expr("sum(mentions) AS mentions"), expr("sum(amount) AS amount"))
        .filter("mentions <> 0 OR amount <> 0")
    )


def _compute_entity_totals(partial_sums: DataFrame) -> DataFrame:
    sum_exprs = weight_sums(weight="double(amount) * pow(10, magnitude)")
    return partial_sums.groupBy("entity").agg(
        expr("sum(mentions) AS mentions"), *sum_exprs
    )
