"""DuckDB batch queries that reproduce the final output of the jobs in `streams`."""

from crowdtone.plans.inputs_sql import (
    DECODED_MESSAGES,
    FIRST_MESSAGES,
    JOINED_TEXT,
    LATEST_POLLS,
    MODEL_MENTIONS,
    POLLS,
    POST,
    HAS_VALID_TIME,
    REPORT_ORDER,
    advice,
    to_utc_date,
    digest,
    rule_based_mentions,
    report,
    sums,
    totals,
    weight,
)
from crowdtone.plans.messages_sql import MERGE_AGGREGATES_SUM, MERGED_REPORT


def _ingested_posts_sql(keyword: str) -> str:
    """Build SQL for published posts, omitting `payload` as its whitespace and escaping may vary."""
    return f"""
        SELECT {POST}, 'investing' AS topic
        FROM (SELECT * REPLACE (if(isfinite(created_utc), created_utc, NULL) AS created_utc)
              FROM ({POLLS}))
        WHERE lower(community) = 'quillmarktraders' AND contains(lower({JOINED_TEXT}), '{keyword}')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id) = 1"""


_BY_WORKER = f"""
    SELECT *, 'partition-' || partition_no AS producer_id
    FROM ({DECODED_MESSAGES}) WHERE partition_no IN (0, 1)"""

_BY_DAY = (
    f"SELECT *, {to_utc_date('epoch(sent_at)')} AS batch_day FROM ({DECODED_MESSAGES})"
)

_BY_HOUR = f"""
    SELECT *, floor(created_utc)::BIGINT // 3600 * 3600 AS hour_start
    FROM ({FIRST_MESSAGES}) WHERE {HAS_VALID_TIME}"""

FEED_INGEST_JOB = _ingested_posts_sql("")

KEYWORD_INGEST_JOB = _ingested_posts_sql("earnings")

SENTIMENT_STREAM_JOB = totals(rule_based_mentions(FIRST_MESSAGES))

PARTITION_WORKER_JOB = totals(rule_based_mentions(_BY_WORKER), "producer_id, entity")

REPORT_STREAM_JOB = MERGED_REPORT

REPORT_INCREMENTS_JOB = report(MERGE_AGGREGATES_SUM)

TOPIC_TO_ADVICE_JOB = f"""
    SELECT report.*, company
    FROM ({report(SENTIMENT_STREAM_JOB)}) report
    LEFT JOIN company_aliases ON lower(entity) = company_alias"""

STREAM_DEDUP_POSTS = f"SELECT {POST}, partition_no, offset_no FROM ({FIRST_MESSAGES})"

STREAM_BATCH_LEADERBOARDS = f"""
    SELECT *, row_number() OVER (PARTITION BY batch_day ORDER BY {REPORT_ORDER}) AS position
    FROM ({totals(rule_based_mentions(_BY_DAY, "epoch(batch_day + 1)"), "batch_day, entity")})"""

STREAM_HOURLY_SENTIMENT = totals(
    rule_based_mentions(_BY_HOUR, "hour_start + 3600"), "hour_start, entity"
)

STREAM_SLIDING_ADVICE = f"""
    SELECT *, {advice()} AS advice
    FROM (SELECT first_day, entity, count(*) AS mentions, {sums(weight("epoch(first_day + 7)"))}
          FROM (SELECT *, {to_utc_date("created_utc")} - unnest(range(7))::INTEGER AS first_day
                FROM ({MODEL_MENTIONS}) WHERE {HAS_VALID_TIME})
          GROUP BY first_day, entity HAVING count(*) >= 10)"""

STREAM_MENTION_BURSTS = f"""
    WITH pauses AS (
        SELECT entity, post_no, created_utc,
               created_utc - lag(created_utc) OVER (PARTITION BY entity ORDER BY created_utc)
                   AS pause
        FROM ({MODEL_MENTIONS}) WHERE {HAS_VALID_TIME}),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY entity ORDER BY created_utc)
                      AS burst
        FROM pauses)
    SELECT entity, floor(min(created_utc))::BIGINT AS first_utc,
           floor(max(created_utc))::BIGINT AS last_utc, count(DISTINCT post_no) AS posts,
           count(*) AS mentions
    FROM numbered GROUP BY entity, burst HAVING posts >= 2"""

STREAM_ADVICE_ALERTS = f"""
    WITH running AS (
        SELECT entity, post_no, (sum(mentions) OVER so_far)::BIGINT AS mentions,
               sum(negative) OVER so_far AS negative, sum(neutral) OVER so_far AS neutral,
               sum(positive) OVER so_far AS positive
        FROM ({totals(MODEL_MENTIONS, "entity, post_no")})
        WINDOW so_far AS (PARTITION BY entity ORDER BY post_no))
    SELECT entity, post_no,
           lag(new_advice, 1, 'Insufficient') OVER (PARTITION BY entity ORDER BY post_no)
               AS old_advice,
           new_advice, mentions
    FROM (SELECT *, {advice()} AS new_advice FROM running) QUALIFY old_advice <> new_advice"""

STREAM_REVISED_TOTALS = totals(rule_based_mentions(LATEST_POLLS))

STREAM_FEED_TOPIC_MATCH = f"""
    SELECT fetch_id, partition_no, offset_no, id,
           (epoch_us(sent_at) - epoch_us(fetched_at)) / 1e6 AS delay_seconds,
           message.score::BIGINT - poll.score AS score_change
    FROM (SELECT DISTINCT * FROM ({POLLS})) poll JOIN ({DECODED_MESSAGES}) message USING (id)
    WHERE abs(delay_seconds) <= 3600"""

DIGEST_STREAM_JOB = digest(REPORT_INCREMENTS_JOB)
