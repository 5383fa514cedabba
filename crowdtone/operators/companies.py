"""Filter extracted entities to known companies and aggregate their spelling variants.

An alias table has the columns `company_alias` (unique, lowercase) and `company`. It is joined to
totals, never to mentions, and Spark broadcasts it only if its measured size is small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string, lit, lower, nullif, posexplode

from crowdtone.functions.advice import advice
from crowdtone.operators.report import on_one_line, rank_entities
from crowdtone.operators.totals import total_sums
from crowdtone.settings import AdviceRule

# Digest sections in display order, mapped to their tone.
DIGEST_TONES = {"Buy": "positive", "Hold": "neutral", "Sell": "negative"}


def match_companies(entities: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `company` by joining the lowercased entity to the alias table; null if unmatched."""
    matched = entities.join(aliases, expr("lower(entity) = company_alias"), "left")
    return matched.select(*entities.columns, "company")


def company_advice(
    totals: DataFrame, aliases: DataFrame, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Aggregate totals by company, count its `spellings` and compute its advice."""
    return (
        match_companies(totals, aliases)
        .filter("company IS NOT NULL")
        .groupBy("company")
        .agg(expr("count(*) AS spellings"), *total_sums())
        .withColumn("advice", advice(rule))
    )


def spelling_conflicts(totals: DataFrame, rule: AdviceRule = AdviceRule()) -> DataFrame:
    """Return names that differ only in case, with their combined advice and a conflict flag."""
    return (
        totals.withColumn("own", nullif(advice(rule), lit("Insufficient")))
        .groupBy(lower("entity").alias("folded"))
        .agg(
            expr("sort_array(collect_list(entity)) AS spellings"),
            expr("coalesce(min(own) <> max(own), false) AS conflict"),
            *total_sums(),
        )
        .filter("size(spellings) > 1")
        .withColumn("combined_advice", advice(rule))
        .select("folded", "spellings", "mentions", "combined_advice", "conflict")
    )


def advice_digest(report: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rank the report entities that match a known company within Buy, Hold and Sell."""
    tone_cases = " ".join(
        f"WHEN '{label}' THEN '{tone}'" for label, tone in DIGEST_TONES.items()
    )
    eligible = (
        match_companies(
            report.select("entity", "mentions", "advice", "positive"), aliases
        )
        .withColumn("tone", expr(f"CASE advice {tone_cases} END"))
        .filter("company IS NOT NULL AND tone IS NOT NULL")
    )
    ranked = rank_entities(eligible, within=["advice"])
    return ranked.select("entity", "company", "mentions", "advice", "tone", "position")


def digest_lines(digest: DataFrame) -> DataFrame:
    """Render a digest as a sorted `line` column, with a heading above each section."""
    headings = [f"{label} ({tone} sentiment):" for label, tone in DIGEST_TONES.items()]
    heading_rows = (
        digest.sparkSession.range(1, numPartitions=1)
        .select(posexplode(lit(headings)))
        .selectExpr("pos + 1L AS list_no", "0L AS position", "col AS line")
    )
    line = format_string(
        "  %d. %s (%s)", "position", *map(on_one_line, ["entity", "company"])
    )
    entries = digest.select(
        expr(f"array_position(array{tuple(DIGEST_TONES)}, advice) AS list_no"),
        "position",
        line.alias("line"),
    )
    return heading_rows.unionByName(entries).orderBy("list_no", "position")
