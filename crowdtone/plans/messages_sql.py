"""Reference DuckDB SQL for the queries in `messages`."""

from crowdtone.plans.inputs_sql import (
    TOTAL_SUMS,
    AGGREGATE_ENTRIES,
    DECODED_MESSAGES,
    MODEL_TOTALS,
    POST,
    advice,
    digest,
    report,
)

_ATTRIBUTED_ENTRIES = f"""
    SELECT * FROM ({AGGREGATE_ENTRIES}) WHERE producer_id IS NOT NULL AND batch_id IS NOT NULL"""

DECODE_POST_MESSAGES = (
    f"SELECT partition_no, offset_no, {POST} FROM ({DECODED_MESSAGES})"
)

DECODE_AGGREGATE_MESSAGES = AGGREGATE_ENTRIES

# Excludes `payload`, since its whitespace and number formatting are unspecified.
ENCODE_AGGREGATE_MESSAGES = (
    f"SELECT *, 'aggregated_results' AS topic FROM ({MODEL_TOTALS})"
)

MERGE_AGGREGATES_SUM = f"""
    SELECT entity, {TOTAL_SUMS}, count(*) AS messages
    FROM ({AGGREGATE_ENTRIES}) GROUP BY entity"""

MERGE_AGGREGATES_LATEST = f"""
    SELECT entity, {TOTAL_SUMS}, count(*) AS producers
    FROM ({_ATTRIBUTED_ENTRIES} QUALIFY row_number() OVER (
        PARTITION BY producer_id, entity ORDER BY batch_id DESC, offset_no DESC) = 1)
    GROUP BY entity"""

SNAPSHOT_INCREMENTS = f"""
    SELECT * FROM (
        SELECT producer_id, batch_id, entity,
               mentions - lag(mentions, 1, 0) OVER history AS mentions,
               negative - lag(negative, 1, 0) OVER history AS negative,
               neutral - lag(neutral, 1, 0) OVER history AS neutral,
               positive - lag(positive, 1, 0) OVER history AS positive
        FROM ({_ATTRIBUTED_ENTRIES} QUALIFY row_number() OVER (
            PARTITION BY producer_id, entity, batch_id ORDER BY offset_no DESC) = 1)
        WINDOW history AS (PARTITION BY producer_id, entity ORDER BY batch_id))
    WHERE mentions <> 0 OR negative <> 0 OR neutral <> 0 OR positive <> 0"""

DOUBLE_COUNT_AUDIT = f"""
    SELECT entity, summed.mentions AS summed_mentions,
           coalesce(latest.mentions, 0) AS latest_mentions,
           summed.mentions / nullif(latest.mentions, 0) AS inflation,
           {advice("summed.")} AS summed_advice, {advice("latest.")} AS latest_advice,
           summed_mentions >= 10 AND latest_mentions < 10 AS false_entry
    FROM ({MERGE_AGGREGATES_SUM}) summed
    LEFT JOIN ({MERGE_AGGREGATES_LATEST}) latest USING (entity)"""

MERGED_REPORT = report(MERGE_AGGREGATES_LATEST)

REPORT_TEXT_JOB = f"""
    WITH report AS ({MERGED_REPORT}),
    blocks AS (
        SELECT 0 AS position,
               ['', '========== ACCUMULATED REPORT (ALL BATCHES) WITH WEIGHTING ==========']
                   AS block
        UNION ALL
        SELECT 1, ['No companies with >= 10 comments yet.', ''] WHERE NOT EXISTS (FROM report)
        UNION ALL
        SELECT position, [
            'Company: ' || translate(entity, chr(13) || chr(10), '  '),
            '  Comment numbers: ' || mentions,
            '  Weighted Sentiment counts: {{''negative'': ' || negative::VARCHAR::DECIMAL(38, 4)
                || ', ''neutral'': ' || neutral::VARCHAR::DECIMAL(38, 4)
                || ', ''positive'': ' || positive::VARCHAR::DECIMAL(38, 4) || '}}',
            '  Investment Advice: ' || if(advice = 'Insufficient',
                'Data insufficient for analysis', 'Suggestions: ' || advice),
            '']
        FROM report)
    SELECT row_number() OVER (ORDER BY position, place) AS line_no, line
    FROM (SELECT position, unnest(block) AS line, generate_subscripts(block, 1) AS place
          FROM blocks)"""

COMPANY_DIGEST_JOB = f"SELECT * EXCLUDE (mentions) FROM ({digest(MERGED_REPORT)})"
