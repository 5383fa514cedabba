"""DuckDB SQL equivalents of the queries in `scoring`."""

from crowdtone.plans.inputs_sql import (
    ALL_POSTS,
    ARCHIVE_POSTS,
    FIRST_POLLS,
    LATEST_POLLS,
    NOW,
    HAS_VALID_TIME,
    advice,
    to_utc_date,
    rule_based_mentions,
    report,
    sums,
    totals,
    weight,
    with_spans,
    with_tone,
)

_BY_COMMUNITY = f"""
    SELECT * REPLACE (lower(coalesce(community, '')) AS community) FROM ({FIRST_POLLS})"""

_BY_DAY = f"SELECT *, {to_utc_date('created_utc')} AS day FROM ({ALL_POSTS}) WHERE {HAS_VALID_TIME}"

EXTRACT_ENTITIES = f"""
    SELECT id, span_no, span.start, span.text AS entity, span.label
    FROM (SELECT id, generate_subscripts(spans, 1)::INTEGER AS span_no, unnest(spans) AS span
          FROM ({with_spans(FIRST_POLLS)}))"""

CLASSIFY_TONE = f"""
    SELECT id, balance, label, exp(-balance) / total AS p_negative, exp(0.5) / total AS p_neutral,
           exp(balance) / total AS p_positive
    FROM (SELECT *, exp(-balance) + exp(0.5) + exp(balance) AS total
          FROM ({with_tone(FIRST_POLLS)}))"""

POST_WEIGHTS = f"""
    SELECT id, 1 + least(coalesce(score, 0), 500) / 500 AS score_factor,
           1 + least(coalesce(comms_num, 0), 100) / 100 AS comment_factor,
           pow(2, -greatest(0, {NOW} - if(NOT isnan(created_utc), created_utc, 0)) / 604800)
               AS decay,
           score_factor * comment_factor * decay AS weight
    FROM ({ALL_POSTS})"""

SCORE_POSTS = f"""
    SELECT id, text, [{{'text': span.text, 'label': span.label}} FOR span IN spans] AS entities,
           label, {weight()} AS weight
    FROM ({with_spans(with_tone(ARCHIVE_POSTS))})"""

POSTS_TO_ADVICE_JOB = report(totals(rule_based_mentions(ALL_POSTS)))

COMMUNITY_SENTIMENT_TOTALS = f"""
    SELECT community, count(*) AS posts, {sums(weight())}
    FROM ({with_tone(_BY_COMMUNITY)}) GROUP BY community"""

COMMUNITY_ENTITY_ADVICE = f"""
    WITH own AS ({totals(rule_based_mentions(_BY_COMMUNITY), "community, entity")}),
    others AS (
        SELECT own.community, own.entity, sum(other.mentions)::BIGINT AS mentions,
               sum(other.negative) AS negative, sum(other.neutral) AS neutral,
               sum(other.positive) AS positive
        FROM own JOIN own AS other ON own.entity = other.entity AND own.community <> other.community
        GROUP BY ALL)
    SELECT own.*, {advice("own.")} AS advice, coalesce(rest.mentions, 0) AS other_mentions,
           {advice("rest.")} AS other_advice
    FROM own LEFT JOIN others rest USING (community, entity)
    WHERE own.mentions + other_mentions >= 10"""

DAILY_ENTITY_SENTIMENT = f"""
    SELECT day, entity, count(DISTINCT id) AS posts, count(*) AS mentions, {sums()}
    FROM ({rule_based_mentions(_BY_DAY, "epoch(day + 1)")}) GROUP BY day, entity"""

TRENDING_ENTITIES = f"""
    SELECT *, (recent + 1) / (earlier + 1) AS growth,
           row_number() OVER (ORDER BY growth DESC, recent DESC, entity) AS position
    FROM (SELECT entity, count(*) FILTER (created_utc >= {NOW} - 604800) AS recent,
                 count(*) FILTER (created_utc < {NOW} - 604800) AS earlier
          FROM ({rule_based_mentions(ALL_POSTS)})
          WHERE created_utc >= {NOW} - 2 * 604800 AND created_utc < {NOW}
          GROUP BY entity HAVING count(*) >= 10)"""

STALE_ENGAGEMENT_EFFECT = f"""
    SELECT entity, coalesce(early.mentions, 0) AS first_mentions,
           coalesce(early.negative + early.neutral + early.positive, 0) AS first_weight,
           {advice("early.")} AS first_advice, coalesce(late.mentions, 0) AS latest_mentions,
           coalesce(late.negative + late.neutral + late.positive, 0) AS latest_weight,
           {advice("late.")} AS latest_advice, first_advice <> latest_advice AS changed
    FROM ({totals(rule_based_mentions(FIRST_POLLS))}) early
    FULL JOIN ({totals(rule_based_mentions(LATEST_POLLS))}) late USING (entity)"""
