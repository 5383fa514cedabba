"""Batch jobs that generate reports."""

from pyspark.sql import DataFrame

from crowdtone.operators.companies import advice_digest, match_companies
from crowdtone.operators.posts import combine_sources
from crowdtone.operators.report import (
    build_advice_report,
    render_report_lines,
    filter_reportable_entities,
)
from crowdtone.operators.scoring import Scorer
from crowdtone.operators.totals import entity_sentiment
from crowdtone.session import materialize
from crowdtone.settings import AdviceRule
from crowdtone.sinks.outputs import (
    REPORT_TEXT,
    save_digest,
    save_lines,
    save_report,
    save_table,
)


def run_advice_pipeline(
    polls: DataFrame,
    records: DataFrame,
    folder: str,
    scorer: Scorer,
    rule: AdviceRule = AdviceRule(),
) -> DataFrame:
    """Run the pipeline end to end, writing `totals`, `report` and `report_text`."""
    mentions = scorer.mentions(combine_sources(polls, records))
    totals = save_table(entity_sentiment(mentions), folder, "totals")
    return save_report(build_advice_report(totals, rule), folder, rule)


def write_report_text(
    totals: DataFrame, folder: str, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Overwrite `report_text` and return its numbered lines."""
    lines = render_report_lines(build_advice_report(totals, rule), rule)
    save_lines(lines, folder, REPORT_TEXT)
    return lines


def write_company_digest(
    totals: DataFrame, aliases: DataFrame, folder: str, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Write the report, then write its matched companies to `digest` and `digest_text`."""
    report = save_report(build_advice_report(totals, rule), folder, rule)
    return save_digest(advice_digest(report, aliases), folder)


def separate_companies(
    totals: DataFrame, aliases: DataFrame, folder: str, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Split reportable entities into `companies` and `unmatched` tables and return their union."""
    entities = filter_reportable_entities(totals, rule).select(
        "entity", "mentions", "advice"
    )
    joined = materialize(
        match_companies(entities, aliases).selectExpr(
            "*", "company IS NOT NULL AS is_company"
        )
    )
    companies = save_table(joined.filter("is_company"), folder, "companies")
    return companies.unionByName(
        save_table(joined.filter("NOT is_company"), folder, "unmatched")
    )
