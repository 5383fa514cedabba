"""Column expressions that derive trading advice from sentiment totals.

The expressions read `mentions`, `negative`, `neutral` and `positive`. When a row has multiple
sets of totals, a column prefix distinguishes them, as in `other_mentions`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, expr

from crowdtone.settings import AdviceRule

ADVICE_LABELS = ("Buy", "Hold", "Sell", "Insufficient")


def sentiment_ratio(tone: str, prefix: str = "") -> Column:
    """Return a sentiment's share of the total weight (including neutral); null if the total is 0."""
    return expr(_ratio_sql(tone, prefix))


def advice(rule: AdviceRule, prefix: str = "") -> Column:
    """Return Buy, Sell or Hold, or Insufficient for too few mentions or zero total weight."""
    return advice_from_thresholds(f"{rule.threshold}D", str(rule.min_mentions), prefix)


def advice_from_thresholds(
    threshold: str, min_mentions: str, prefix: str = ""
) -> Column:
    """Return the advice label for thresholds given as SQL expressions, such as column names."""
    # Each ratio incurs floating-point rounding before the subtraction. Dividing the difference
    # instead would change the label for some totals that lie exactly on the threshold.
    positive_ratio = _ratio_sql("positive", prefix)
    negative_ratio = _ratio_sql("negative", prefix)
    return expr(f"""
        CASE WHEN {prefix}mentions IS NULL THEN 'Insufficient'
             WHEN {prefix}mentions < {min_mentions} OR {_total_weight_sql(prefix)} = 0 THEN 'Insufficient'
             WHEN {positive_ratio} - {negative_ratio} > {threshold} THEN 'Buy'
             WHEN {negative_ratio} - {positive_ratio} > {threshold} THEN 'Sell'
             ELSE 'Hold' END
    """)


def is_reported(rule: AdviceRule) -> Column:
    """Return whether a row qualifies for the report. Nonzero sums that cancel out still qualify.

    A count that overflowed to null also qualifies: it gets no advice but must remain visible.
    """
    has_nonzero_weight = "(negative <> 0 OR neutral <> 0 OR positive <> 0)"
    return expr(
        f"mentions IS NULL OR mentions >= {rule.min_mentions} AND {has_nonzero_weight}"
    )


def round_for_ranking(weight_col: str) -> Column:
    """Round a sum to 9 decimal places so floating-point summation order cannot break ties."""
    return F.round(weight_col, 9)


def report_order() -> list[Column]:
    """Return the report's sort keys: positive weight descending, then entity name ascending."""
    return [round_for_ranking("positive").desc(), asc("entity")]


def _total_weight_sql(prefix: str) -> str:
    return f"({prefix}positive + {prefix}negative + {prefix}neutral)"


def _ratio_sql(tone: str, prefix: str) -> str:
    return f"try_divide({prefix}{tone}, {_total_weight_sql(prefix)})"
