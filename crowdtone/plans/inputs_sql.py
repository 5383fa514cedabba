"""Reference DuckDB SQL for the shared inputs and business rules.

These statements verify the Spark code independently, so they hard-code every value and share no
code with it.
"""

NOW = 1706659200

POST = "id, title, score, url, comms_num, created_utc, selftext"
TOTALS = "mentions, negative, neutral, positive"
TONES = "('negative', 'neutral', 'positive')"
JOINED_TEXT = "(coalesce(title, '') || ' ' || coalesce(selftext, ''))"
WORDS = rf"regexp_extract_all({JOINED_TEXT}, '[\pL\pN_]+')"
HAS_VALID_TIME = "created_utc > 0 AND created_utc < 4e9"
REPORT_ORDER = "round(positive, 9) DESC, entity"
TOTAL_SUMS = """
    sum(mentions)::BIGINT AS mentions,
    sum(negative) AS negative, sum(neutral) AS neutral, sum(positive) AS positive
"""


def strip_whitespace(text: str) -> str:
    """Build an expression that strips leading and trailing whitespace."""
    whitespace_pattern = r"[\pZ\t-\r\x1c-\x1f\x{85}]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def to_utc_date(epoch_seconds: str) -> str:
    """Build an expression that converts Unix epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor(floor({epoch_seconds}) / 86400)::INTEGER)"


def weight(now: object = NOW, half_life: object = 604800) -> str:
    """Build an expression for a post's weight: capped engagement with exponential time decay."""
    created_at = "CASE WHEN isnan(created_utc) THEN 0 ELSE coalesce(created_utc, 0) END"
    return f"""(
        (1 + least(coalesce(score, 0), 500) / 500) * (1 + least(coalesce(comms_num, 0), 100) / 100)
        * pow(2, -greatest(0, ({now}) - {created_at}) / ({half_life})))"""


def sums(value: str = "weight") -> str:
    """Build one expression per tone that sums `value`, defaulting to 0."""
    return ", ".join(
        f"coalesce(sum({value}) FILTER (label = '{tone}'), 0) AS {tone}"
        for tone in ("negative", "neutral", "positive")
    )


def advice(
    prefix: str = "", threshold: str = "0.15::DOUBLE", min_mentions: object = 10
) -> str:
    """Build a CASE expression that derives advice from a row's sentiment totals."""
    total = f"({prefix}positive + {prefix}negative + {prefix}neutral)"
    return f"""
        CASE WHEN coalesce({prefix}mentions, 0) < {min_mentions} OR {total} = 0 THEN 'Insufficient'
             WHEN {prefix}positive / {total} - {prefix}negative / {total} > {threshold} THEN 'Buy'
             WHEN {prefix}negative / {total} - {prefix}positive / {total} > {threshold} THEN 'Sell'
             ELSE 'Hold' END"""


def totals(mentions_sql: str, by: str = "entity") -> str:
    """Build a query that aggregates mention counts and tone weights per group."""
    return f"SELECT {by}, count(*) AS mentions, {sums()} FROM ({mentions_sql}) GROUP BY {by}"


def report(totals_sql: str) -> str:
    """Build a query that filters entity totals, adds advice and ranks the result."""
    return f"""
        SELECT entity, {TOTALS}, {advice()} AS advice,
               row_number() OVER (ORDER BY {REPORT_ORDER}) AS position
        FROM ({totals_sql})
        WHERE mentions >= 10 AND (negative <> 0 OR neutral <> 0 OR positive <> 0)"""


def digest(report_sql: str) -> str:
    """Build a query that matches a ranked report to companies and lists them by advice."""
    return f"""
        SELECT entity, company, mentions, advice,
               CASE advice WHEN 'Buy' THEN 'positive' WHEN 'Hold' THEN 'neutral' ELSE 'negative' END
                   AS tone,
               row_number() OVER (PARTITION BY advice ORDER BY report.position) AS position
        FROM ({report_sql}) report JOIN company_aliases ON lower(entity) = company_alias
        WHERE advice <> 'Insufficient'"""


def with_spans(posts_sql: str) -> str:
    """Build a query that adds `text` and the `spans` that match `entity_names`."""
    token_pattern = r"'(?s)[\pL\pN_]+|.'"
    return rf"""
        WITH posts AS MATERIALIZED (
            SELECT *, {strip_whitespace(JOINED_TEXT)} AS text, row_number() OVER () AS post_key
            FROM ({posts_sql})),
        pieces AS (
            SELECT post_key, unnest(parts) AS part, generate_subscripts(parts, 1) AS place,
                   (SELECT max(len(regexp_extract_all(entity_name, {token_pattern}))) FROM entity_names)
                       AS reach
            FROM (SELECT post_key, regexp_extract_all(text, {token_pattern}) AS parts FROM posts)),
        places AS (
            SELECT post_key, part, lag(part, 1, '') OVER in_text AS behind,
                   (sum(length(part)) OVER in_text - length(part) + 1)::INTEGER AS start,
                   string_agg(part, '') OVER (in_text ROWS BETWEEN CURRENT ROW AND reach FOLLOWING)
                       AS ahead
            FROM pieces WINDOW in_text AS (PARTITION BY post_key ORDER BY place)),
        longest AS (
            SELECT post_key, arg_max({{'text': entity_name, 'label': label, 'start': start}},
                                     length(entity_name)) AS span
            FROM places JOIN entity_names ON part = regexp_extract(entity_name, {token_pattern})
            WHERE starts_with(ahead, entity_name)
              AND NOT regexp_matches(behind || ahead[length(entity_name) + 1], '[\pL\pN_]')
            GROUP BY post_key, start),
        found AS (
            SELECT post_key, list_reduce(list([span] ORDER BY span.start), lambda kept, next:
                if(next[1].start < kept[-1].start + length(kept[-1].text), kept, kept || next)
            ) AS spans
            FROM longest GROUP BY post_key)
        SELECT posts.* EXCLUDE (post_key), coalesce(spans, []) AS spans
        FROM posts LEFT JOIN found USING (post_key)"""


def with_tone(posts_sql: str) -> str:
    """Build a query that adds `balance` and `label` using the tone lexicon."""
    return f"""
        WITH posts AS MATERIALIZED (SELECT *, row_number() OVER () AS post_key FROM ({posts_sql})),
        hits AS (
            SELECT post_key,
                   count_if(polarity = 'positive') - count_if(polarity = 'negative') AS net
            FROM (SELECT post_key, lower(unnest({WORDS}[1:512])) AS word FROM posts)
            JOIN tone_lexicon USING (word) GROUP BY post_key)
        SELECT posts.* EXCLUDE (post_key), coalesce(net, 0)::INTEGER AS balance,
               CASE WHEN net > 0 THEN 'positive' WHEN net < 0 THEN 'negative' ELSE 'neutral' END
                   AS label
        FROM posts LEFT JOIN hits USING (post_key)"""


def rule_based_mentions(posts_sql: str, now: object = NOW) -> str:
    """Build a query that scores posts by name matching and tone lexicon, one row per mention."""
    return f"""
        SELECT * EXCLUDE (spans, text), {weight(now)} AS weight,
               unnest([span.text FOR span IN spans IF span.label = 'ORG']) AS entity
        FROM ({with_spans(with_tone(posts_sql))})"""


def parse_archive_count(text: str) -> str:
    """Build an expression that parses an archive field as an integer, or NULL if invalid."""
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast({text} AS INTEGER), NULL)"


ARCHIVE_TIME = r"""
    CASE WHEN regexp_full_match(timestamp_text, '\d+(\.\d+)?') THEN timestamp_text::DOUBLE
         WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
              THEN epoch(try_strptime(timestamp_text, '%Y-%m-%d %H:%M:%S')) END"""


def archive_posts(relation: str, order: str) -> str:
    """Build a query that keeps the first record with a body for each id and casts its fields."""
    return f"""
        SELECT id, title, {parse_archive_count("score")} AS score, url,
               {parse_archive_count("comms_num")} AS comms_num, {ARCHIVE_TIME} AS created_utc,
               body AS selftext, {order}
        FROM {relation} WHERE body <> '' AND id <> ''
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1"""


ARCHIVE_POSTS = archive_posts("archive_posts", "seq")

POLLS = "SELECT * RENAME (num_comments AS comms_num) FROM feed_polls WHERE id <> ''"

FIRST_POLLS = (
    f"{POLLS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id) = 1"
)

LATEST_POLLS = f"""
    {POLLS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

ALL_POSTS = f"""
    WITH feed AS ({FIRST_POLLS}), archive AS ({ARCHIVE_POSTS})
    SELECT {POST}, 'feed' AS source, id IN (SELECT id FROM archive) AS in_both FROM feed
    UNION ALL
    SELECT {POST}, 'archive', false FROM archive WHERE id NOT IN (SELECT id FROM feed)"""

_JSON = "try_cast(try(decode(payload)) AS JSON)"
_JSON_OBJECT = f"if(json_type({_JSON}) = 'OBJECT', {_JSON}, NULL)"
_INTEGERS = "('BIGINT', 'UBIGINT')"
_NUMBERS = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _extract_json_field(name: str, json_types: str, sql_type: str) -> str:
    value = f"try_cast(object ->> '{name}' AS {sql_type})"
    return f"if(json_type(object, '{name}') IN {json_types}, {value}, NULL) AS {name}"


DECODED_MESSAGES = f"""
    SELECT *, object ->> 'id' AS id, object ->> 'title' AS title, object ->> 'url' AS url,
           object ->> 'selftext' AS selftext, {_extract_json_field("score", _INTEGERS, "INTEGER")},
           {_extract_json_field("comms_num", _INTEGERS, "INTEGER")},
           {_extract_json_field("created_utc", _NUMBERS, "DOUBLE")}
    FROM (SELECT DISTINCT *, {_JSON_OBJECT} AS object FROM post_messages)
    WHERE topic = 'investing'"""

FIRST_MESSAGES = f"""
    SELECT * FROM ({DECODED_MESSAGES}) WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at, partition_no, offset_no) = 1"""

AGGREGATE_ENTRIES = f"""
    WITH entries AS (
        SELECT offset_no, producer_id, batch_id, entry.key AS entity,
               entry.value -> 'Comment numbers' AS tally, entry.value -> 'Sentiment counts' AS tones
        FROM (SELECT DISTINCT *, {_JSON_OBJECT} AS object FROM aggregate_messages),
             json_each(object) AS entry
        QUALIFY row_number() OVER (PARTITION BY offset_no, entry.key ORDER BY entry.id DESC) = 1)
    SELECT offset_no, producer_id, batch_id, entity, try_cast(tally AS BIGINT) AS mentions,
           coalesce(try_cast(tones -> 'negative' AS DOUBLE), 0) AS negative,
           coalesce(try_cast(tones -> 'neutral' AS DOUBLE), 0) AS neutral,
           coalesce(try_cast(tones -> 'positive' AS DOUBLE), 0) AS positive
    FROM entries
    WHERE json_type(tally) IN {_INTEGERS} AND mentions IS NOT NULL AND json_type(tones) = 'OBJECT'
      AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                       json_type(tones, ['$.negative', '$.neutral', '$.positive']))"""

MODEL_MENTIONS = f"""
    SELECT * EXCLUDE (span), {strip_whitespace("span.text")} AS entity, lower(tone) AS label,
           {weight()} AS weight
    FROM (SELECT * EXCLUDE (entities, selftext, logits), unnest(entities) AS span,
                 generate_subscripts(entities, 1)::INTEGER AS span_no
          FROM tagged_posts WHERE lower(tone) IN {TONES})
    WHERE span.label = 'ORG' AND entity <> ''"""

MODEL_TOTALS = totals(MODEL_MENTIONS)

POSTS_WITH_ORGS = f"""
    SELECT *, coalesce(list_sort(list_distinct(
        [nullif({strip_whitespace("span.text")}, '') FOR span IN entities IF span.label = 'ORG']
    )), []) AS orgs
    FROM tagged_posts WHERE {strip_whitespace(JOINED_TEXT)} <> ''"""

LOGIT_LABEL = """
    CASE WHEN len(logits) = 3 AND len([x FOR x IN logits IF isfinite(x)]) = 3
         THEN ['negative', 'neutral', 'positive'][list_position(logits, list_max(logits))] END"""
