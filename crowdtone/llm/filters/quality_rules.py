"""Heuristic quality rules with adaptive thresholds per language and source.

A fixed cutoff tuned for English prose rejects German for its long words and source code for its
symbols. A fixed percentile drops the same fraction of clean and noisy sources. The thresholds are
therefore interquartile range (IQR) fences computed for each document's group.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

from crowdtone.llm.filters.quantile_sketch import (
    merge,
    estimate_quantiles,
    build_sketches,
)
from crowdtone.llm.filters.statistics import STATISTICS, with_statistics
from crowdtone.operators.hot_keys import join_skewed_groups
from crowdtone.session import materialize_as_table

# Grouping levels, from the most specific to the whole corpus.
_SCOPES = ("array(lang, source)", "array(lang)", "slice(array(lang), 1, 0)")


@dataclass(frozen=True)
class Rule:
    """An upper or two-sided bound on the ratio of two statistics, `count / per`.

    `min_spread` is a floor on the IQR, needed when, for example, most documents have no symbols.
    The count may violate its bound by up to `slack`, so a single long URL or acronym does not
    cause a short text to be rejected.
    """

    name: str
    count: str
    per: str
    min_spread: float
    slack: int
    two_sided: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Quality rule settings. Fences lie `spreads` times the IQR beyond the quartiles.

    Two base rules apply to every document: `min_words`, and `max_repeat_percent` of words in
    repeated windows. Groups with fewer than `min_group` documents fall back to the fences of the
    next broader scope.
    """

    rules: tuple[Rule, ...] = (
        Rule(
            "word_length",
            "word_chars",
            "n_words",
            min_spread=0.15,
            slack=60,
            two_sided=True,
        ),
        Rule("symbols", "n_symbols", "n_words", min_spread=0.01, slack=2),
        Rule("capitals", "n_capitals", "word_chars", min_spread=0.02, slack=20),
        Rule("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.05, slack=1),
        Rule("echoes", "n_echo_words", "n_words", min_spread=0.01, slack=3),
    )
    spreads: float = 6.0
    min_group: int = 30
    min_words: int = 10
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame, settings: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed`, `kept` and `broken_rules`.

    Fences are estimated from quantile sketches of all documents that pass the base rules. Text is
    read once and never shuffled. Null text has no words and fails, a null `lang` or `source` forms
    its own group, and fences are inclusive. Duplicate rows are counted and returned once per
    occurrence. Only `doc_id`, `lang`, `source` and `text` are read. There is no text length limit,
    and empty input produces empty output.
    """
    too_repetitive = f"100 * n_repeat_words > {settings.max_repeat_percent} * n_words"
    doc_stats = materialize_as_table(
        with_statistics(docs.select("doc_id", "lang", "source", "text"))
        .drop("text")
        .withColumn(
            "base_failed", expr(f"n_words < {settings.min_words} OR {too_repetitive}")
        )
    )
    fences = materialize_as_table(
        compute_group_fences(doc_stats.filter("NOT base_failed"), settings)
    )

    global_fences = fences.filter("size(scope) = 0").select("fences").scalar()
    stats_with_fences = doc_stats.withColumn("own", lit(None))
    for num_keys, scope in zip((2, 1), _SCOPES):
        group_fences = fences.filter(
            f"size(scope) = {num_keys} AND documents >= {settings.min_group}"
        )
        scoped_stats = stats_with_fences.withColumn("scope", expr(scope))
        joined = join_skewed_groups(scoped_stats, group_fences, "scope", "documents")
        stats_with_fences = joined.select(
            *doc_stats.columns, coalesce("own", "fences").alias("own")
        )
    violations = array_compact(
        array(*(_name_if_violated(rule) for rule in settings.rules))
    )
    return (
        stats_with_fences.withColumn("fences", coalesce("own", global_fences))
        .withColumn("broken_rules", violations)
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
        .select("doc_id", *STATISTICS, "base_failed", "kept", "broken_rules")
    )


def compute_group_fences(doc_stats: DataFrame, settings: QualityRules) -> DataFrame:
    """Compute the `documents` count and `fences` for each `scope`.

    A scope is a language and source, a language, or the whole corpus. Sketches are built only for
    the most specific groups and then merged into the broader ones.
    """
    ratio_entries = ", ".join(
        f"'{r.name}', try_divide({r.count}, {r.per})" for r in settings.rules
    )
    ratios = doc_stats.selectExpr(
        "lang", "source", f"explode(map({ratio_entries})) AS (rule, ratio)"
    )
    sketches = build_sketches(ratios, ["lang", "source", "rule"], "ratio")
    scoped_sketches = sketches.withColumn(
        "scope", expr(f"explode(array({', '.join(_SCOPES)}))")
    )
    keys = ["scope", "rule"]
    quartiles = estimate_quantiles(
        merge(scoped_sketches, keys), keys, {"lower": 0.25, "upper": 0.75}
    )

    def build_fence(rule: Rule) -> Column:
        margin = f"{settings.spreads}D * greatest(upper - lower, {rule.min_spread}D)"
        bounds = expr(f"struct(lower - {margin} AS low, upper + {margin} AS high)")
        return F.max(when(col("rule") == rule.name, bounds)).alias(rule.name)

    return quartiles.groupBy("scope").agg(
        F.max("count").alias("documents"),
        struct(*map(build_fence, settings.rules)).alias("fences"),
    )


def _name_if_violated(rule: Rule) -> Column:
    numerator = col(rule.count)
    denominator = col(rule.per)
    fence = col("fences")[rule.name]
    is_violated = numerator > fence["high"] * denominator + rule.slack
    if rule.two_sided:
        is_violated |= numerator < fence["low"] * denominator - rule.slack
    return when(is_violated, rule.name)
