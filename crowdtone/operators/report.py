"""Build the ranked Buy/Hold/Sell report and render it as text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    format_string,
    lit,
    nvl2,
    size,
    translate,
    when,
)

from crowdtone.functions.advice import (
    advice,
    is_reported,
    report_order,
    sentiment_ratio,
)
from crowdtone.operators.ordering import with_group_position, with_position
from crowdtone.schemas import TOTAL_COLUMNS
from crowdtone.settings import TONES, AdviceRule

# Line templates for the fixed-format text report.
BANNER = "========== ACCUMULATED REPORT (ALL BATCHES) WITH WEIGHTING =========="
ENTITY_LINE = "Company: %s"
MENTIONS_LINE = "  Comment numbers: %d"
OVERFLOW_LINE = "  Comment numbers: too many to count"
SUMS_LINE = (
    "  Weighted Sentiment counts: {'negative': %.4f, 'neutral': %.4f, 'positive': %.4f}"
)
ADVICE_LINE = "  Investment Advice: Suggestions: %s"
NO_ADVICE_LINE = "  Investment Advice: Data insufficient for analysis"
EMPTY_REPORT_LINE = "No companies with >= %d comments yet."


def entity_advice(totals: DataFrame, rule: AdviceRule = AdviceRule()) -> DataFrame:
    """Add each entity's positive and negative ratios, `advice` and `reported` flag."""
    return totals.withColumns(
        {
            "positive_ratio": sentiment_ratio("positive"),
            "negative_ratio": sentiment_ratio("negative"),
            "advice": advice(rule),
            "reported": is_reported(rule),
        }
    )


def filter_reportable_entities(
    totals: DataFrame, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Keep entities that meet the mention threshold and have non-zero weight, and add `advice`.

    `totals` must be fully merged: filtering partial aggregates would permanently drop entities.
    """
    reportable = totals.filter(is_reported(rule)).select("entity", *TOTAL_COLUMNS)
    return reportable.withColumn("advice", advice(rule))


def rank_entities(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `position`, the rank by positive weight, overall or within each group."""
    if within:
        return with_group_position(totals, within, report_order()).drop("group_size")
    return with_position(totals, report_order())


def build_advice_report(
    totals: DataFrame, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Return the reportable entities in rank order, with their `advice` and `position`."""
    return rank_entities(filter_reportable_entities(totals, rule))


def on_one_line(text: str) -> Column:
    """Replace line breaks with spaces."""
    return translate(text, "\r\n", "  ")


def render_report_block() -> Column:
    """Render a report row as an array of lines, ending with a blank line."""
    return array(
        format_string(ENTITY_LINE, on_one_line("entity")),
        nvl2("mentions", format_string(MENTIONS_LINE, "mentions"), lit(OVERFLOW_LINE)),
        # Rounding first keeps a tiny negative sum from printing as -0.0000.
        format_string(SUMS_LINE, *(F.round(tone, 4) for tone in TONES)),
        when(expr("advice = 'Insufficient'"), NO_ADVICE_LINE).otherwise(
            format_string(ADVICE_LINE, "advice")
        ),
        lit(""),
    )


def render_report_lines(
    report: DataFrame, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Render a ranked report as `line_no` and `line` rows, preserving the input order."""
    header = ["", BANNER]
    if report.isEmpty():
        lines = lit([*header, EMPTY_REPORT_LINE % rule.min_mentions, ""])
        blocks = report.sparkSession.range(1, numPartitions=1).select(
            lines, size(lines)
        )
    else:
        blocks = report.withColumn("block", render_report_block()).select(
            when(expr("position = 1"), concat(lit(header), "block")).otherwise(
                col("block")
            ),
            expr(f"{len(header)} + position * size(block)"),
        )
    return (
        blocks.toDF("lines", "last_no")
        .selectExpr("last_no - size(lines) + 1L AS first_no", "posexplode_outer(lines)")
        .selectExpr("first_no + pos AS line_no", "col AS line")
    )
