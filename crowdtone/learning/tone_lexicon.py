"""Sentiment lexicon of positive and negative words, including slang, learned from labelled posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr

from crowdtone.functions.text import concat_title_body, words
from crowdtone.session import materialize, repartition_small_scan
from crowdtone.sinks.outputs import save_table


def find_polar_words(
    tagged: DataFrame, min_posts: int = 10, min_log_odds: float = 1.0
) -> DataFrame:
    """Return words with a large smoothed log odds ratio between positive and negative posts."""
    polar_posts = tagged.filter("lower(tone) IN ('positive', 'negative')").selectExpr(
        "title", "selftext", "lower(tone) = 'positive' AS is_positive"
    )
    count_exprs = [
        expr("count_if(is_positive) AS positive_posts"),
        expr("count_if(NOT is_positive) AS negative_posts"),
    ]
    num_positive, num_negative = polar_posts.agg(*count_exprs).first()
    log_odds = f"""
        ln((positive_posts + 1) / ({num_positive} - positive_posts + 1))
        - ln((negative_posts + 1) / ({num_negative} - negative_posts + 1))
    """
    return (
        repartition_small_scan(polar_posts)
        .withColumn("word", explode(array_distinct(words(concat_title_body()))))
        .groupBy("word")
        .agg(*count_exprs)
        .filter(f"positive_posts + negative_posts >= {min_posts}")
        .withColumn("log_odds", expr(log_odds))
        .filter(f"abs(log_odds) >= {min_log_odds}D")
        .withColumn("polarity", expr("if(log_odds > 0, 'positive', 'negative')"))
    )


def learn_tone_lexicon(tagged: DataFrame, lexicon: DataFrame, folder: str) -> DataFrame:
    """Save the polar words as the `tone_lexicon` table.

    Returns the words with their counts and a `listed` flag for those already in `lexicon`.
    """
    polar_words = materialize(find_polar_words(tagged))
    save_table(polar_words.select("word", "polarity"), folder, "tone_lexicon")
    listed_words = lexicon.selectExpr("word", "true AS listed")
    return polar_words.join(listed_words, "word", "left").fillna({"listed": False})
