"""Sentiment and advice over time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, expr

from crowdtone.functions.advice import advice
from crowdtone.functions.times import epoch_to_utc_date, end_of_day, is_valid_epoch
from crowdtone.functions.weights import creation_time, post_weight
from crowdtone.operators.ordering import with_position
from crowdtone.operators.posts import combine_sources
from crowdtone.operators.scoring import (
    Annotator,
    Scorer,
    explode_org_mentions,
    with_text,
)
from crowdtone.operators.totals import (
    add_totals,
    entity_sentiment,
    compute_post_contributions,
    weight_sums,
)
from crowdtone.settings import DAY, HOUR, TONES, WEEK, AdviceRule, Weighting


def daily_sentiment(
    posts: DataFrame, scorer: Scorer, only_day: date | None = None
) -> DataFrame:
    """Aggregate sentiment and count distinct `posts` per entity and UTC creation `day`.

    Posts are weighted as of the end of their creation day, so old and recent days are comparable.
    """
    dated_posts = posts.filter(is_valid_epoch()).withColumn(
        "day", epoch_to_utc_date("created_utc")
    )
    if only_day is not None:
        dated_posts = dated_posts.filter(col("day") == only_day)
    contributions = compute_post_contributions(
        scorer.score(dated_posts, as_of=end_of_day("day"))
    )
    return contributions.groupBy("day", "entity").agg(
        expr("count(*) AS posts"),
        expr("sum(mentions) AS mentions"),
        *weight_sums(weight="contribution"),
    )


def hourly_sentiment(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate sentiment per entity and creation `hour_start`, weighted as of the hour's end."""
    hour_start = expr(f"floor(created_utc) div {HOUR} * {HOUR}")
    hourly_posts = posts.filter(is_valid_epoch()).withColumn("hour_start", hour_start)
    mentions = scorer.mentions(hourly_posts, as_of=expr(f"hour_start + {HOUR}"))
    return entity_sentiment(mentions, by=["hour_start"])


def sliding_sentiment(
    mentions: DataFrame, weighting: Weighting, days: int = 7
) -> DataFrame:
    """Aggregate sentiment per entity over sliding windows of length `days`, keyed by `first_day`.

    A window starts at every UTC midnight. Mentions are reweighted as of the end of each window.
    """
    windowed = (
        mentions.filter(is_valid_epoch())
        .withColumn("day", epoch_to_utc_date("created_utc"))
        .withColumn("days_before", expr(f"explode(sequence(0, {days - 1}))"))
        .withColumn("first_day", expr("date_sub(day, days_before)"))
        .withColumn("weight", post_weight(weighting, end_of_day("first_day", days - 1)))
    )
    return entity_sentiment(windowed, by=["first_day"])


def decay_totals(totals: DataFrame, days: str, weighting: Weighting) -> DataFrame:
    """Decay the three sentiment sums by `days`, a SQL expression. Counts do not decay."""
    factor = f"pow(2, -({days}) * {DAY}D / {weighting.half_life}D)"
    return totals.withColumns({tone: expr(f"{tone} * {factor}") for tone in TONES})


def advice_history(
    mentions: DataFrame,
    first_day: date,
    last_day: date,
    weighting: Weighting = Weighting(),
    rule: AdviceRule = AdviceRule(),
) -> DataFrame:
    """Compute totals and advice as of the end of each day, along with `previous_advice`."""
    increments = daily_additions(mentions, first_day, last_day, weighting)
    lag_expr = "lag(advice) OVER (PARTITION BY entity ORDER BY day) AS previous_advice"
    return compute_daily_advice(
        increments, "entity", last_day, weighting, rule
    ).selectExpr("*", lag_expr)


def daily_additions(
    mentions: DataFrame,
    first_day: date,
    last_day: date,
    weighting: Weighting,
    known_at: str = "NULL",
) -> DataFrame:
    """Aggregate mentions per entity and effective date (`entered`), weighted as of that day's end.

    A mention takes effect at the latest of its creation time, `first_day` and `known_at`, a SQL
    expression in Unix seconds.
    """
    effective_time = (
        f"greatest(created_utc, {known_at}, unix_date(DATE'{first_day}') * {DAY}D)"
    )
    weighted_mentions = (
        mentions.withColumn("created_utc", creation_time())
        .filter(f"{effective_time} < (unix_date(DATE'{last_day}') + 1) * {DAY}D")
        .withColumn("entered", epoch_to_utc_date(effective_time))
        .withColumn("weight", post_weight(weighting, end_of_day("entered")))
    )
    return entity_sentiment(weighted_mentions, by=["entered"])


def compute_daily_advice(
    increments: DataFrame,
    key: str,
    last_day: date,
    weighting: Weighting,
    rule: AdviceRule,
) -> DataFrame:
    """Return running totals and advice for each `key` and `day` with enough mentions.

    All weights decay at the same rate, so daily totals are carried forward instead of mentions.
    """
    # Each key has few rows per day at this point, so one shuffle by key covers the remaining steps.
    carried_forward = (
        increments.repartition(key)
        .withColumn(
            "age", expr(f"explode(sequence(0, datediff(DATE'{last_day}', entered)))")
        )
        .withColumn("day", expr("date_add(entered, age)"))
    )
    return (
        add_totals(decay_totals(carried_forward, "age", weighting), by=["day", key])
        .filter(f"mentions >= {rule.min_mentions}")
        .withColumn("advice", advice(rule))
    )


def trending_entities(
    polls: DataFrame,
    records: DataFrame,
    find_entities: Annotator,
    as_of: float,
    period: int = WEEK,
    min_mentions: int = AdviceRule.min_mentions,
) -> DataFrame:
    """Rank entities by period-over-period `growth` in mentions."""
    in_range = f"created_utc >= {as_of - 2 * period}D AND created_utc < {as_of}D"
    masked_text = {c: expr(f"if({in_range}, {c}, NULL)") for c in ("title", "selftext")}
    posts = combine_sources(
        polls, records, lambda versions: versions.withColumns(masked_text)
    )
    counts = (
        explode_org_mentions(find_entities(with_text(posts.filter(in_range))))
        .groupBy("entity")
        .agg(
            expr(f"count_if(created_utc >= {as_of - period}D) AS recent"),
            expr(f"count_if(created_utc < {as_of - period}D) AS earlier"),
        )
        .filter(f"recent + earlier >= {min_mentions}")
        .withColumn("growth", expr("(recent + 1) / (earlier + 1)"))
    )
    return with_position(counts, [desc("growth"), desc("recent"), asc("entity")])
