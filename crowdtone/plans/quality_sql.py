"""DuckDB SQL equivalents of the queries in `quality`."""

from crowdtone.plans.inputs_sql import (
    ARCHIVE_TIME,
    DECODED_MESSAGES,
    JOINED_TEXT,
    LOGIT_LABEL,
    POSTS_WITH_ORGS,
    TONES,
    parse_archive_count,
    strip_whitespace,
    with_spans,
    with_tone,
)

POST_MESSAGE_QUARANTINE = f"""
    SELECT partition_no, offset_no,
           CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                WHEN object IS NULL THEN 'not_an_object'
                WHEN coalesce(id, '') = '' THEN 'no_id'
                WHEN json_type(object, 'score') <> 'NULL' AND score IS NULL THEN 'bad_score'
                WHEN json_type(object, 'comms_num') <> 'NULL' AND comms_num IS NULL
                     THEN 'bad_comms_num'
                WHEN json_type(object, 'created_utc') <> 'NULL' AND created_utc IS NULL
                     THEN 'bad_time' END AS reason,
           coalesce(octet_length(payload), 0) AS payload_bytes
    FROM ({DECODED_MESSAGES}) WHERE reason IS NOT NULL"""

ARCHIVE_ROW_AUDIT = f"""
    SELECT outcome, count(*) AS records,
           count(*) FILTER (score <> '' AND {parse_archive_count("score")} IS NULL) AS bad_score,
           count(*) FILTER (comms_num <> '' AND {parse_archive_count("comms_num")} IS NULL)
               AS bad_comms_num,
           count(*) FILTER (timestamp_text <> '' AND {ARCHIVE_TIME} IS NULL) AS bad_time
    FROM (SELECT *,
                 CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                      WHEN coalesce(id, '') = '' THEN 'no_id'
                      WHEN seq > min(seq) FILTER (body <> '') OVER (PARTITION BY id) THEN 'repeat'
                      ELSE 'kept' END AS outcome
          FROM archive_posts)
    GROUP BY outcome"""

MODEL_OUTPUT_VALIDATION = f"""
    WITH spans AS (
        SELECT post_no, span.label, {strip_whitespace("span.text")} AS name, text
        FROM (SELECT post_no, {strip_whitespace(JOINED_TEXT)} AS text, unnest(entities) AS span
              FROM tagged_posts))
    SELECT post_no, 'no_tone' AS fault FROM tagged_posts WHERE tone IS NULL
    UNION SELECT post_no, 'unknown_tone' FROM tagged_posts WHERE lower(tone) NOT IN {TONES}
    UNION SELECT post_no, 'bad_logits' FROM tagged_posts WHERE {LOGIT_LABEL} IS NULL
    UNION SELECT post_no, 'no_entities' FROM tagged_posts WHERE entities IS NULL
    UNION SELECT post_no, 'bad_span' FROM spans WHERE label IS NULL OR coalesce(name, '') = ''
    UNION SELECT post_no, 'span_not_in_text' FROM spans WHERE NOT contains(text, name)"""

SOURCE_RECONCILIATION = f"""
    SELECT id, count(*) FILTER (source = 'feed') AS feed_rows,
           count(*) FILTER (source = 'archive') AS archive_rows,
           count(*) FILTER (source = 'topic') AS messages,
           count(DISTINCT coalesce(selftext, '')) AS bodies,
           ['unpublished', 'published', 'republished'][least(messages, 2) + 1] AS status
    FROM (SELECT id, selftext, 'feed' AS source FROM (SELECT DISTINCT * FROM feed_polls)
          UNION ALL SELECT id, body, 'archive' FROM archive_posts
          UNION ALL SELECT id, selftext, 'topic' FROM ({DECODED_MESSAGES}))
    WHERE id <> '' GROUP BY id"""

TONE_AGREEMENT = f"""
    SELECT *, posts / sum(posts) OVER (PARTITION BY tagged_label) AS share
    FROM (SELECT if(lower(tone) IN {TONES}, lower(tone), 'invalid') AS tagged_label,
                 coalesce({LOGIT_LABEL}, 'invalid') AS logit_label, label AS lexicon_label,
                 count(*) AS posts
          FROM ({with_tone("FROM tagged_posts")}) GROUP BY ALL)"""

NAME_LIST_EVALUATION = f"""
    SELECT entity, count(*) FILTER (entity IN orgs) AS tagged_posts,
           count(*) FILTER (entity IN found) AS found_posts,
           count(*) FILTER (entity IN orgs AND entity IN found) AS both_posts,
           both_posts / nullif(found_posts, 0) AS precision,
           both_posts / nullif(tagged_posts, 0) AS recall
    FROM (SELECT orgs, [span.text FOR span IN spans IF span.label = 'ORG'] AS found,
                 unnest(list_distinct(orgs || found)) AS entity
          FROM ({with_spans(POSTS_WITH_ORGS)}) WHERE entities IS NOT NULL)
    GROUP BY entity"""
