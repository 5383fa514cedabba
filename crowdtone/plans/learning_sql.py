"""Reference DuckDB SQL for the only query in `learning` with an exact result."""

from crowdtone.plans.inputs_sql import WORDS

LEARN_TONE_LEXICON = f"""
    WITH counts AS (
        SELECT word, count(*) FILTER (tone = 'positive') AS p,
               count(*) FILTER (tone = 'negative') AS n,
               (SELECT count(*) FROM tagged_posts WHERE lower(tone) = 'positive') AS all_p,
               (SELECT count(*) FROM tagged_posts WHERE lower(tone) = 'negative') AS all_n
        FROM (SELECT DISTINCT post_no, lower(tone) AS tone, lower(unnest({WORDS})) AS word
              FROM tagged_posts)
        GROUP BY word)
    SELECT word, p AS positive_posts, n AS negative_posts,
           ln((p + 1) / (all_p - p + 1)) - ln((n + 1) / (all_n - n + 1)) AS log_odds,
           if(log_odds > 0, 'positive', 'negative') AS polarity,
           word IN (SELECT word FROM tone_lexicon) AS listed
    FROM counts WHERE p + n >= 10 AND abs(log_odds) >= 1"""
