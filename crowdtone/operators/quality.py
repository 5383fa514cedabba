"""Data quality checks for source data and model output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    contains,
    count_if,
    exists,
    expr,
    isnull,
    transform,
    when,
)

from crowdtone.functions.archive_values import parse_count, parse_time
from crowdtone.functions.text import distinct_orgs, concat_title_body, strip
from crowdtone.functions.tone import normalize_tone, normalize_tone_strict, valid_logits
from crowdtone.operators.messages import decode_posts, get_message_key_columns
from crowdtone.operators.posts import drop_incomplete_records
from crowdtone.operators.scoring import Annotator, with_orgs, with_text
from crowdtone.operators.tone import tone_from_logits


def with_archive_outcome(records: DataFrame) -> DataFrame:
    """Add the `outcome` of each archive record: no_body, no_id, repeat or kept."""
    # Use the unique `seq` as the join key, so a heavily duplicated id does not cause skew.
    first_records = (
        drop_incomplete_records(records).groupBy("id").agg(expr("min(seq) AS seq"))
    )
    outcome_sql = """
        CASE WHEN coalesce(body, '') = '' THEN 'no_body'
             WHEN coalesce(id, '') = '' THEN 'no_id'
             WHEN _kept THEN 'kept'
             ELSE 'repeat' END AS outcome
    """
    flagged = records.join(
        first_records.selectExpr("seq", "true AS _kept"), "seq", "left"
    )
    return flagged.selectExpr(*records.columns, outcome_sql)


def summarize_outcomes(records: DataFrame) -> DataFrame:
    """Count records and per-field parse failures for each outcome."""
    checks = {
        "bad_score": ("score", parse_count),
        "bad_comms_num": ("comms_num", parse_count),
        "bad_time": ("timestamp_text", parse_time),
    }
    return records.groupBy("outcome").agg(
        expr("count(*) AS records"),
        *(
            count_if(expr(f"{field} <> ''") & isnull(parse(field))).alias(name)
            for name, (field, parse) in checks.items()
        ),
    )


def with_model_faults(tagged: DataFrame, strict: bool = False) -> DataFrame:
    """Add `faults`, each post's failed annotation checks. If `strict`, unknown tones fail the job."""
    label = normalize_tone_strict() if strict else normalize_tone()
    checks = {
        "no_tone": expr("tone IS NULL"),
        "unknown_tone": when(expr("tone IS NOT NULL"), isnull(label)),
        "bad_logits": isnull(valid_logits()),
        "no_entities": expr("entities IS NULL"),
        "bad_span": expr(
            "exists(entities, span -> span.label IS NULL) "
            "OR exists(_names, name -> coalesce(name, '') = '')"
        ),
        "span_not_in_text": exists(
            "_names", lambda name: ~contains(concat_title_body(), name)
        ),
    }
    faults = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    names = transform(array_distinct("entities.text"), lambda text: strip(text))
    return (
        tagged.withColumn("_names", names).withColumn("faults", faults).drop("_names")
    )


def reconcile_sources(
    polls: DataFrame, records: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count each id's records in the feed, archive and topic, and its distinct `bodies`.

    Bodies are shuffled as SHA-256 digests, never as text.
    """

    def fingerprint_records(
        df: DataFrame, source: str, key_cols: list[str], body_col: str
    ) -> DataFrame:
        return df.filter("id <> ''").selectExpr(
            "id",
            f"'{source}' AS source",
            f"concat_ws(' ', {', '.join(key_cols)}) AS record",
            f"unhex(sha2(coalesce({body_col}, ''), 256)) AS body",
        )

    count_cols = ("feed_rows", "archive_rows", "messages")
    counts_per_body = (
        fingerprint_records(polls, "feed_rows", ["fetch_id"], "selftext")
        .unionByName(fingerprint_records(records, "archive_rows", ["seq"], "body"))
        .unionByName(
            fingerprint_records(
                decode_posts(messages),
                "messages",
                get_message_key_columns(messages),
                "selftext",
            )
        )
        .distinct()
        .groupBy("id", "body")
        .agg(*(expr(f"count_if(source = '{name}') AS {name}") for name in count_cols))
    )
    status_sql = """
        CASE messages WHEN 0 THEN 'unpublished' WHEN 1 THEN 'published' ELSE 'republished' END
    """
    return (
        counts_per_body.groupBy("id")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in count_cols),
            expr("count(*) AS bodies"),
        )
        .withColumn("status", expr(status_sql))
    )


def tone_agreement(tagged: DataFrame, classify_tone: Annotator) -> DataFrame:
    """Count posts by tagged, logit and lexicon label, with their `share` of the tagged label."""
    with_logit_label = tone_from_logits(tagged).withColumnRenamed(
        "label", "logit_label"
    )
    labels = classify_tone(with_text(with_logit_label)).select(
        normalize_tone().alias("tagged_label"),
        "logit_label",
        expr("label AS lexicon_label"),
    )
    return (
        labels.fillna("invalid")
        .groupBy(*labels.columns)
        .agg(expr("count(*) AS posts"))
        .withColumn(
            "share", expr("posts / sum(posts) OVER (PARTITION BY tagged_label)")
        )
    )


def evaluate_names(tagged: DataFrame, find_entities: Annotator) -> DataFrame:
    """Compute per-entity precision and recall of `find_entities` against the tagged spans."""
    posts = with_orgs(tagged.filter("entities IS NOT NULL")).drop("entities")
    comparison = find_entities(with_text(posts)).select(
        "orgs", distinct_orgs().alias("found")
    )
    entity_sets = {
        "tagged": "orgs",
        "found": "found",
        "both": "array_intersect(orgs, found)",
    }
    map_entries_sql = ", ".join(
        f"'{kind}', {names}" for kind, names in entity_sets.items()
    )
    return (
        comparison.selectExpr(f"explode(map({map_entries_sql})) AS (kind, names)")
        .selectExpr("kind", "explode(names) AS entity")
        .groupBy("entity")
        .agg(
            *(
                expr(f"count_if(kind = '{kind}') AS {kind}_posts")
                for kind in entity_sets
            )
        )
        .selectExpr(
            "*",
            "try_divide(both_posts, found_posts) AS precision",
            "try_divide(both_posts, tagged_posts) AS recall",
        )
    )
