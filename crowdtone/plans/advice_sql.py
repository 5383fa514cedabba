"""Reference DuckDB SQL for the queries in `advice`."""

from crowdtone.plans.inputs_sql import (
    TOTAL_SUMS,
    LOGIT_LABEL,
    MODEL_MENTIONS,
    MODEL_TOTALS,
    POSTS_WITH_ORGS,
    advice,
    to_utc_date,
    sums,
    weight,
)

_CONTRIBUTIONS = f"""
    SELECT entity, label, post_no, title, count(*) AS mentions,
           count(*) * any_value(weight) AS contribution
    FROM ({MODEL_MENTIONS}) GROUP BY entity, label, post_no, title
    QUALIFY sum(count(*)) OVER (PARTITION BY entity) >= 10"""

_CONTRIBUTION_ORDER = "round(contribution, 9) DESC, post_no"

TONE_FROM_LOGITS = f"""
    SELECT post_no, terms[1] / list_sum(terms) AS p_negative,
           terms[2] / list_sum(terms) AS p_neutral,
           terms[3] / list_sum(terms) AS p_positive, label
    FROM (SELECT post_no, {LOGIT_LABEL} AS label,
                 if(label IS NULL, NULL, [exp(x - list_max(logits)) FOR x IN logits]) AS terms
          FROM tagged_posts)"""

ORG_MENTIONS = f"SELECT post_no, span_no, entity, label, weight FROM ({MODEL_MENTIONS})"

DISTINCT_ORGS = f"SELECT post_no, orgs FROM ({POSTS_WITH_ORGS})"

POSTS_BY_ENTITY = f"""
    SELECT entity, post_no, row_number() OVER (PARTITION BY entity ORDER BY post_no) AS position,
           count(*) OVER (PARTITION BY entity) AS posts, title, score, comms_num, created_utc
    FROM (SELECT *, unnest(orgs) AS entity FROM ({POSTS_WITH_ORGS}))"""

ENTITY_SENTIMENT = MODEL_TOTALS

ENTITY_SENTIMENT_PER_POST = f"""
    SELECT entity, count(*) AS posts, {sums(weight())}
    FROM (SELECT *, {LOGIT_LABEL} AS label, unnest(orgs) AS entity FROM ({POSTS_WITH_ORGS}))
    WHERE label IS NOT NULL GROUP BY entity"""

OVERALL_SENTIMENT_TOTALS = f"""
    SELECT count(label) AS posts, {sums(weight())}
    FROM (SELECT *, {LOGIT_LABEL} AS label FROM tagged_posts)"""

ENTITY_ADVICE = f"""
    SELECT entity, mentions, positive / nullif(positive + negative + neutral, 0) AS positive_ratio,
           negative / nullif(positive + negative + neutral, 0) AS negative_ratio,
           {advice()} AS advice,
           mentions >= 10 AND (negative <> 0 OR neutral <> 0 OR positive <> 0) AS reported
    FROM ({MODEL_TOTALS})"""

MATCH_COMPANIES = f"""
    SELECT entity, mentions, advice, company, company IS NOT NULL AS is_company
    FROM ({ENTITY_ADVICE}) LEFT JOIN company_aliases ON lower(entity) = company_alias
    WHERE reported"""

COMPANY_ADVICE = f"""
    SELECT *, {advice()} AS advice
    FROM (SELECT company, count(*) AS spellings, {TOTAL_SUMS}
          FROM ({MODEL_TOTALS}) JOIN company_aliases ON lower(entity) = company_alias
          GROUP BY company)"""

ENTITY_SPELLING_CONFLICTS = f"""
    SELECT folded, spellings, mentions, {advice()} AS combined_advice, conflict
    FROM (SELECT lower(entity) AS folded, list(entity ORDER BY entity) AS spellings, {TOTAL_SUMS},
                 count(DISTINCT own) FILTER (own <> 'Insufficient') > 1 AS conflict
          FROM (SELECT *, {advice()} AS own FROM ({MODEL_TOTALS}))
          GROUP BY folded HAVING count(*) > 1)"""

ADVICE_HISTORY = f"""
    WITH daily AS (
        SELECT day, entity, count(*) AS mentions, {sums(weight("epoch(day + 1)"))}
        FROM (SELECT *, DATE '2024-01-01' + unnest(range(30))::INTEGER AS day
              FROM ({MODEL_MENTIONS}))
        WHERE created_utc IS NULL OR isnan(created_utc) OR created_utc < epoch(day + 1)
        GROUP BY day, entity HAVING count(*) >= 10),
    advised AS (SELECT *, {advice()} AS advice FROM daily)
    SELECT today.*, yesterday.advice AS previous_advice
    FROM advised today
    LEFT JOIN advised yesterday
        ON today.entity = yesterday.entity AND today.day = yesterday.day + 1"""

TOP_POSTS_PER_ENTITY = f"""
    SELECT entity, label,
           row_number() OVER (PARTITION BY entity, label ORDER BY {_CONTRIBUTION_ORDER})::INTEGER
               AS position,
           post_no, title, mentions, contribution
    FROM ({_CONTRIBUTIONS}) QUALIFY position <= 3"""

ADVICE_WITHOUT_TOP_POST = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY entity ORDER BY {_CONTRIBUTION_ORDER}) AS position,
               count(*) OVER (PARTITION BY entity) AS posts,
               contribution / nullif(sum(contribution) OVER (PARTITION BY entity), 0) AS share
        FROM ({_CONTRIBUTIONS})),
    rest AS (
        SELECT entity, sum(mentions)::BIGINT AS mentions, {sums("contribution")}
        FROM ranked WHERE position > 1 GROUP BY entity)
    SELECT entity, posts, {advice("whole.")} AS advice, post_no AS top_post_no, share AS top_share,
           coalesce(rest.mentions, 0) AS rest_mentions, {advice("rest.")} AS rest_advice,
           advice <> rest_advice AS fragile
    FROM ranked JOIN ({MODEL_TOTALS}) whole USING (entity) LEFT JOIN rest USING (entity)
    WHERE position = 1"""

ADVICE_PARAMETER_SWEEP = f"""
    WITH settings AS (
        SELECT *, unnest([5, 10, 50]) AS min_mentions
        FROM (SELECT *, unnest([5, 15, 30]) AS threshold_percent
              FROM (SELECT unnest([1, 7, 14]) AS half_life_days))),
    weighed AS (
        SELECT half_life_days, entity, count(*) AS mentions,
               {sums(weight(half_life="half_life_days * 86400"))}
        FROM (SELECT *, unnest([1, 7, 14]) AS half_life_days FROM ({MODEL_MENTIONS}))
        GROUP BY half_life_days, entity),
    advised AS (
        SELECT settings.*, entity, {advice("usual.")} AS usual,
               {advice("weighed.", "threshold_percent / 100", "min_mentions")} AS advice
        FROM settings LEFT JOIN weighed USING (half_life_days)
        LEFT JOIN ({MODEL_TOTALS}) usual USING (entity))
    SELECT half_life_days, threshold_percent, min_mentions,
           count(entity) FILTER (advice = 'Buy') AS buy,
           count(entity) FILTER (advice = 'Hold') AS hold,
           count(entity) FILTER (advice = 'Sell') AS sell,
           count(entity) FILTER (advice = 'Insufficient') AS insufficient,
           count(entity) FILTER (advice <> usual) AS changed
    FROM advised GROUP BY ALL"""

DECAYED_TOTALS_UPSERT = f"""
    SELECT entity, count(*) AS mentions,
           {sums(weight("epoch(day + 1)") + " * pow(2, (day - final_day) / 7)")},
           max(day) AS last_day
    FROM (SELECT *, {to_utc_date("epoch(tagged_at)")} AS day,
                 (SELECT {to_utc_date("epoch(max(tagged_at))")} FROM tagged_posts) AS final_day
          FROM ({MODEL_MENTIONS}))
    GROUP BY entity"""
